"""Best-fit packing: whole documents in as few training sequences as possible.

Every document becomes token ids and an end mark.  Only documents longer than a sequence
are cut, into full sequences and a rest.  The pieces are packed by minimum bin slack: each
sequence gets the longest piece left and, of all combinations of the pieces left, one that
fills it best.  A subset-sum search finds it: a bit for every sum that the lengths looked
at so far can reach.

Which pieces go together depends on their lengths alone, and there are at most
``CAPACITY`` different ones.  So Spark counts the pieces of each length, and one short
search per combination, not per sequence, decides how often it is used.  All pieces of a
length are numbered by the task that encoded them and their place in it; the number tells
the sequence.  No task sees more than its own pieces, and no group of equal lengths is
sorted.

The result holds the ids of each piece as little-endian numbers of four bytes.  A null
text counts as empty and is packed as its end mark.  Repeated rows are packed as often as
they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm.texts import kept_once, map_batches
from cinelake.llm.tokens import byte_characters

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END = 1
#: Chunks of text after which a worker forgets those not seen lately, and the longest that it remembers.
REMEMBERED, LONGEST = 300_000, 60
#: How the vocabulary marks the end of a word, and the last letter of the Latin blocks without combining marks.
WORD_END, LAST_LATIN = "</w>", "\u024f"
#: Documents whose ids a task holds at a time.
PART = 500


class Chunks(dict):
    """The ids of each chunk of text between two blanks, as bytes, worked out when first asked for.

    The tokenizer drops blanks and no token reaches over one, so the ids of a text are
    those of its chunks in order.  Most chunks are one word of Latin letters, perhaps with a
    mark after it.  A faster encoder with the same vocabulary gives the ids of such a word;
    a zero byte stands for the word's end.  All other chunks go to the tokenizer itself.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        values = {character: byte for byte, character in enumerate(byte_characters())}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            start = token.removesuffix(WORD_END) or token
            ranks[bytes(values[c] for c in start) + b"\0" * (start != token)] = rank
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def _encoded(self, chunk: str) -> bytes:
        if chunk[-1:] in (",", ".") and chunk[:-1].isalpha():
            return self[chunk[:-1]] + self[chunk[-1]]
        word = chunk.lower()
        if word.isalpha() and max(word) <= LAST_LATIN:
            return np.array(self.words.encode_ordinary(word + "\0"), "<u4").tobytes()
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self._encoded(chunk)
        if len(chunk) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(1)
def loaded(definition: str) -> Chunks:
    """One per worker process, for all its tasks."""
    return Chunks(definition)


def encoded_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document with their ids, and each one's ``place`` among those of its length in its ``task``."""
    end = np.uint32(END).tobytes()

    def run(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        own, seen, task = loaded(definition), Counter(), TaskContext.get().partitionId()
        parts = ((ids[n : n + PART], texts[n : n + PART]) for ids, texts in batches for n in range(0, len(ids), PART))
        for ids, texts in parts:
            out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids", "task", "place")}
            for doc_id, text in zip(ids, texts, strict=True):
                tokens = own.ids(text or "") + end
                for piece, start in enumerate(range(0, len(tokens) // 4, capacity)):
                    found = tokens[start * 4 : (start + capacity) * 4]
                    length = len(found) // 4
                    for name, value in zip(out, (doc_id, piece, start, length, found, task, seen[length]), strict=True):
                        out[name].append(value)
                    seen[length] += 1
            yield out

    schema = "doc_id long, piece int, start long, length long, ids binary, task int, place long"
    return map_batches(documents, ["doc_id", "text"], schema, run)


def fullest(available: dict[int, int], room: int) -> Counter[int]:
    """Lengths whose sum is the largest possible up to ``room``; ``available`` tells how many there are of each.

    The longest lengths are looked at first, so the short ones stay for later.
    """
    reached, steps = 1, []
    for length in sorted((n for n in available if n <= room), reverse=True):
        left, times = min(available[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << times * length) & ((2 << room) - 1)
            left, times = left - times, times * 2
        if reached >> room:
            break
    chosen, total = Counter(), reached.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += times
            total -= times * length
    return chosen


def combinations(histogram: dict[int, int], capacity: int = CAPACITY) -> Iterator[tuple[Counter[int], int]]:
    """Combinations of lengths and how many sequences get each; together they use up the histogram.

    As long as there are enough pieces, the next sequence would get the same combination,
    so it is searched for once.
    """
    left = {length: count for length, count in histogram.items() if count}
    while left:
        longest = max(left)
        others = {length: count - (length == longest) for length, count in left.items()}
        chosen = fullest({length: count for length, count in others.items() if count}, capacity - longest)
        chosen[longest] += 1
        sequences = min(left[length] // times for length, times in chosen.items())
        yield chosen, sequences
        for length, times in chosen.items():
            left[length] -= times * sequences
            if not left[length]:
                del left[length]


def places(histogram: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows of (length, first number, first sequence, pieces a sequence, offset), sorted.

    From its first number on, the pieces of a length fill consecutive sequences.
    """
    rows, used, sequence = [], Counter(), 0
    for chosen, sequences in combinations(histogram, capacity):
        offset = 0
        for length, times in chosen.items():
            rows.append((length, used[length], sequence, times, offset))
            used[length] += times * sequences
            offset += times * length
        sequence += sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_whole(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all ``documents`` (doc_id, text) with their place in a sequence; ``tokenizer`` is a file."""
    pieces = kept_once(encoded_pieces(documents, Tokenizer.from_file(tokenizer).to_str(), capacity))
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = kept_once(counts.select("task", "length", "pieces", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first")))
    # At most one number per length.
    histogram = {row["length"]: row["n"] for row in first.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    table = places(histogram, capacity)

    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        order = lambda lengths, numbers: (lengths << 48) + numbers
        found = table[np.searchsorted(order(table[:, 0], table[:, 1]), order(length, number), "right") - 1]
        since = number - found[:, 1]
        sequence, offset = found[:, 2] + since // found[:, 3], found[:, 4] + since % found[:, 3] * length
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("first") + F.col("place"))
    found = pieces.join(first.drop("pieces"), ["task", "length"]).withColumn("placed", placed)
    return found.select("doc_id", "piece", "start", "length", "ids", "placed.sequence_id", "placed.offset")


def whole_document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The folder's documents packed whole, with checksums for ids; ``tokenizers`` is the folder of the tokenizer file."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_whole(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return packed.select(*(F.crc32("ids").alias("ids_crc32") if name == "ids" else name for name in packed.columns))
