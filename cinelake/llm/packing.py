"""Packing: documents cut and joined into training sequences of equal length, alike next to alike.

Every document becomes token ids and an end mark.  Full windows of a document are
sequences of their own.  What is left of each document, its tail, shares windows with
tails that resemble it: a BM25 search ranks the unused tails of a shard by the pairs of
tokens they have in common with the seed of a window, and the best ones fill it.  Each tail
that joins a window adds its own neighbours to the search.  The last one is cut where the
window ends, and the rest of it is the next seed.  Where no unused tail resembles those
before it, the longest one follows.

Tails are dealt to shards of about ``SHARD`` documents by their content.  Each tail has a
sketch of its token windows.  It goes by the part of the sketch that most tails share,
unless these are too many for a shard; then by the rarest part.  A tail that shares no part
goes by its most unusual token.  So documents that
resemble each other meet in one shard, however many documents there are; only the tails of
a group larger than a shard are dealt to several.  Each shard has an inverted index of its
own and is packed by one task, so memory is bounded and the shards run in parallel.  The
last tokens of a shard, too few for a window, become sequences whose lengths are powers of
two.  No sequence needs padding.

The result holds the token ids of each piece as little-endian numbers of four bytes, so
that they are stored and shuffled compactly (``numpy.frombuffer(ids, "<u4")`` reads them).
The pieces of a ``sequence_id``, joined in the order of ``offset``, are one sequence.

A null text counts as empty and is packed as its end mark.  Repeated rows are packed as
often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm.texts import kept_once, map_batches, small, windows
from cinelake.llm.tokens import SPLIT_PATTERN, token_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW = 1024
END = 0
SHARD = 1024
#: Tokens of a window that sketches compare, and the windows in a sketch.
WIDTH, SKETCH = 16, 8
#: Documents whose ids a task holds at a time.
PART = 1000
#: Usual BM25 constants, and how many of the rarest token pairs of a seed make its query.
K1, B, QUERY = 1.2, 0.75, 32

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(1)
def encoder(definition: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level BPE definition in a faster encoder that gives the same ids."""
    ranks = {token: rank for rank, token in token_bytes(Tokenizer.from_str(definition)).items()}
    special = {token["content"].encode() for token in json.loads(definition)["added_tokens"]}
    return tiktoken.Encoding(
        "packing",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={token: rank for token, rank in ranks.items() if token not in special},
        special_tokens={},
    )


ENCODED = (
    "row long, doc_id long, doc_tokens long, windows array<binary>, tail binary, sketch array<long>, unusual long"
)


def encode(documents: DataFrame, definition: str) -> DataFrame:
    """Per row: its number, its tokens, the ids of its full windows and of its tail, and what the tail is like.

    Row numbers leave room for one number per full window behind them.
    """

    def run(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        own = encoder(definition)
        number = TaskContext.get().partitionId() << 33
        # Parts of a batch, since ids take about as much room as their texts.
        parts = ((ids[n : n + PART], texts[n : n + PART]) for ids, texts in batches for n in range(0, len(ids), PART))
        for ids, texts in parts:
            out = {field.split()[0]: [] for field in ENCODED.split(", ")}
            for doc_id, text in zip(ids, texts, strict=True):
                tokens = np.append(np.array(own.encode_ordinary(text or ""), "<u4"), np.uint32(END))
                full = len(tokens) // WINDOW * WINDOW
                tail = tokens[full:]
                sketch = np.unique(windows(tail.astype(np.uint64), WIDTH))[:SKETCH].view(np.int64)
                cut = [tokens[n : n + WINDOW].tobytes() for n in range(0, full, WINDOW)]
                row = (number, doc_id, len(tokens), cut, tail.tobytes(), sketch.tolist(), int(tail.max(initial=0)))
                for values, value in zip(out.values(), row, strict=True):
                    values.append(value)
                number += 1 + len(cut)
            yield out

    return map_batches(documents, ["doc_id", "text"], ENCODED, run)


def dealt(tails: DataFrame, size: int) -> DataFrame:
    """(row, shard): tails with common content in the same one of the shards of about ``size`` tails."""
    parts = tails.select("row", F.explode("sketch").alias("part"))
    shared = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    order = F.struct(F.when(F.col("n") <= size / 2, -F.col("n")).otherwise(F.col("n")), "part")
    common = parts.join(shared, "part").groupBy("row").agg(F.min_by("part", order).alias("common"))
    keyed = tails.select("row", F.xxhash64("doc_id", "doc_tokens").alias("own"), "unusual").join(common, "row", "left")
    keyed = kept_once(keyed.select("row", "own", F.coalesce("common", "unusual").alias("content")))
    # Contents of many tails; there are few of them.
    large = keyed.groupBy("content").agg(F.ceil(F.count(F.lit(1)) / size).alias("split")).filter("split > 1")
    place = F.pmod("own", F.coalesce("split", F.lit(1)))
    shards = max(1, -(-keyed.count() // size))
    shard = F.pmod(F.xxhash64("content", place), F.lit(shards)).alias("shard")
    return keyed.join(small(large), "content", "left").select("row", shard)


def terms(tail: np.ndarray) -> np.ndarray:
    """Pairs of neighbouring tokens as numbers of 31 bits."""
    return (windows(tail.astype(np.uint64), 2) >> np.uint64(33)).astype(np.int64)


class Index:
    """BM25 over the tails of one shard."""

    def __init__(self, tails: list[np.ndarray]):
        self.size = len(tails)
        held = [terms(tail) for tail in tails]
        lengths = np.array([len(found) for found in held])
        owner = np.repeat(np.arange(self.size, dtype=np.int64), lengths)
        pairs, times = np.unique(np.concatenate(held) << 32 | owner, return_counts=True)
        self.owners = pairs & 0xFFFFFFFF
        self.terms, self.starts, found = np.unique(pairs >> 32, return_index=True, return_counts=True)
        self.ends = self.starts + found
        self.rarity = np.log(1 + (self.size - found + 0.5) / (found + 0.5))
        relative = lengths[self.owners] / max(1.0, lengths.mean())
        weight = times * (K1 + 1) / (times + K1 * (1 - B + B * relative))
        self.weights = weight * np.repeat(self.rarity, found)

    def scores(self, tail: np.ndarray) -> np.ndarray:
        """Score of every tail of the shard for the rarest pairs of the given one that others share."""
        asked = np.searchsorted(self.terms, np.unique(terms(tail)))
        asked = asked[self.ends[asked] - self.starts[asked] > 1]
        asked = asked[np.argsort(-self.rarity[asked], kind="stable")[:QUERY]]
        if not len(asked):
            return np.zeros(self.size)
        places = np.concatenate([np.arange(self.starts[n], self.ends[n]) for n in asked])
        return np.bincount(self.owners[places], self.weights[places], self.size)


def fill_windows(tails: list[np.ndarray]) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (tail, start, end); every token of every tail is in exactly one."""
    index = Index(tails)
    lengths, unused = [len(tail) for tail in tails], np.ones(len(tails), bool)
    by_length = iter(sorted(range(len(tails)), key=lambda n: -lengths[n]))
    last: list[tuple[int, int, int]] = []
    room, scores = WINDOW, np.zeros(len(tails))
    for _ in tails:
        n = int(np.where(unused, scores, -1.0).argmax())
        if scores[n] <= 0:
            n = next(k for k in by_length if unused[k])
        unused[n], start, own = False, 0, index.scores(tails[n])
        scores = scores + own
        if lengths[n] >= room:
            yield [*last, (n, 0, room)]
            last, start, room, scores = [], room, WINDOW, own
        if start < lengths[n]:
            last.append((n, start, lengths[n]))
            room -= lengths[n] - start
    # The rest is shorter than a window: cut it at powers of two, the largest first.
    left = sum(end - start for _, start, end in last)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            n, start, end = last.pop(0)
            taken = min(room, end - start)
            sequence.append((n, start, start + taken))
            if start + taken < end:
                last.insert(0, (n, start + taken, end))
            room -= taken
        yield sequence


def _pack(shard: int, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "doc_tokens", "row"])
    ids, totals = rows["doc_id"].tolist(), rows["doc_tokens"].tolist()
    tails = [np.frombuffer(tail, "<u4") for tail in rows["tail"]]
    pieces = []
    for number, window in enumerate(fill_windows(tails)):
        offset = 0
        for n, start, end in window:
            before, part = totals[n] // WINDOW * WINDOW, tails[n][start:end].tobytes()
            # Sequences of tails have even numbers, full windows odd ones.
            pieces.append((ids[n], before + start, end - start, part, totals[n], (shard << 32 | number) * 2, offset))
            offset += end - start
    packed = pd.DataFrame(pieces, columns=[field.split()[0] for field in PIECES.split(", ")])
    return packed.astype({"doc_id": "Int64"})


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of all ``documents`` (doc_id, text) with their place in a sequence; ``tokenizer`` is a file."""
    encoded = kept_once(encode(documents, Tokenizer.from_file(tokenizer).to_str()))
    full = encoded.select("row", "doc_id", "doc_tokens", F.posexplode("windows").alias("n", "ids")).select(
        "doc_id",
        (F.col("n").cast("long") * WINDOW).alias("start"),
        F.lit(WINDOW).cast("long").alias("length"),
        "ids",
        "doc_tokens",
        ((F.col("row") + F.col("n")) * 2 + 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    tails = encoded.filter(F.length("tail") > 0)
    sharded = tails.select("row", "doc_id", "doc_tokens", "tail").join(dealt(tails, SHARD), "row")
    packed = sharded.groupBy("shard").applyInPandas(lambda key, rows: _pack(int(key[0]), rows), PIECES)
    return full.unionByName(packed)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The folder's documents packed, with checksums for ids; ``tokenizers`` is the folder of the tokenizer file."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return packed.select(*(F.crc32("ids").alias("ids_crc32") if name == "ids" else name for name in packed.columns))
