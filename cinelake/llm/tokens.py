"""Byte-level BPE: texts to token ids and back.

A rank file lists the tokens as bytes with their ids.  From it a tokenizer of the
``tokenizers`` library is put together: every byte is written as one printable
character, and any two tokens whose joined bytes are a token may merge, lowest id first.
The split pattern cuts the text into pieces that are encoded separately.  Most pieces are
words that come again, so each worker keeps the tokens of recent pieces.

Decoding joins the bytes of the ids.  One character may be spread over several tokens,
so bytes are joined first and read as UTF-8 afterwards; ids that start or end inside a
character give the replacement character there.

A null text counts as empty and has no tokens.  Texts are encoded whole, whatever their
length.  Every row gives one row, and an empty table gives an empty result.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from cinelake.llm.texts import map_batches

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, letters, digits and signs with at most one blank before them, then blanks.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces that a worker remembers before it starts afresh.
REMEMBERED = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer of single pieces with the given ranks; pieces that are tokens themselves are taken whole."""
    letters = byte_characters()
    spell = lambda token: "".join(letters[b] for b in token)
    merges = [
        (spell(token[:cut]), spell(token[cut:]))
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(len(token) - 1, 0, -1)
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {spell(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True, cache_capacity=0))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class Pieces(dict):
    """The ids of each piece, worked out when first asked for."""

    def __init__(self, definition: str, pattern: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.split = regex.compile(pattern)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = ids = tuple(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return ids

    def ids(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split.findall(text))))

    def places(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each token in code points; the parts of a split character share its place."""
        found = ((m.start(), self.tokenizer.encode(m[0], add_special_tokens=False)) for m in self.split.finditer(text))
        return [(start + a, start + b) for start, piece in found for a, b in piece.offsets]


@lru_cache(2)
def loaded(definition: str, pattern: str) -> Pieces:
    """One per worker process, for all its tasks."""
    return Pieces(definition, pattern)


def token_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes of each id: the byte table read backwards."""
    values = {character: byte for byte, character in enumerate(byte_characters())}
    return {rank: bytes(values[c] for c in token) for token, rank in tokenizer.get_vocab(with_added_tokens=False).items()}


def encode(documents: DataFrame, tokenizer: Tokenizer, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Per row: ``doc_id``, token ``ids`` and the ``starts`` and ``ends`` of each token in code points."""
    definition = tokenizer.to_str()

    def run(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        own = loaded(definition, pattern)
        for ids, texts in batches:
            places = [own.places(text or "") for text in texts]
            yield {
                "doc_id": ids,
                "ids": [own.ids(text or "") for text in texts],
                "starts": [[a for a, _ in row] for row in places],
                "ends": [[b for _, b in row] for row in places],
            }

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return map_batches(documents, ["doc_id", "text"], schema, run)


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Per row of (doc_id, ids): ``doc_id`` and the ``text`` that the ids spell."""
    definition = tokenizer.to_str()

    def run(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        table = token_bytes(Tokenizer.from_str(definition))
        for ids, rows in batches:
            spelled = [b"".join(map(table.__getitem__, row or ())) for row in rows]
            yield {"doc_id": ids, "text": [value.decode("utf-8", "replace") for value in spelled]}

    return map_batches(encoded, ["doc_id", "ids"], "doc_id long, text string", run)


def round_trip(documents: DataFrame, tokenizer: Tokenizer, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Per row: ``n_tokens``, a digest of the ids, and a digest of the bytes decoded from them."""
    definition = tokenizer.to_str()

    def run(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        own = loaded(definition, pattern)
        table = token_bytes(own.tokenizer)
        numbers = {i: str(i) for i in table}

        def digests(text: str | None) -> tuple[int, str, str]:
            ids = own.ids(text or "")
            listed = ",".join(map(numbers.__getitem__, ids)).encode()
            return len(ids), sha256(listed).hexdigest(), sha256(b"".join(map(table.__getitem__, ids))).hexdigest()

        for ids, texts in batches:
            yield {"doc_id": ids} | dict(
                zip(("n_tokens", "ids_sha256", "decoded_sha256"), zip(*map(digests, texts), strict=True), strict=True)
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(documents, ["doc_id", "text"], schema, run)


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document of the folder encoded and decoded; ``tokenizers`` is the folder of the rank file."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), build_tokenizer(ranks))
