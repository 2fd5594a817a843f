"""Phrase collocations: words that stand together more often than apart.

The counts come from stripes.  The stripe of a prefix, a phrase of up to three words, maps
each next word to the times it follows.  Tasks build the stripes of their own documents,
and stripes of equal prefixes are merged word by word.  The merged stripes tell all that is
needed: the entries count the phrases one word longer, the entry of a prefix in the stripe
of its own first words is the total of that prefix, and the largest entries show whether a
phrase mostly occurs inside a longer one.

Stripes are built one prefix length after the other, from no word to three.  A phrase can
only be frequent if both phrases without its first and without its last word are.  So
stripes hold no other phrases.  The frequent ones are looked up in a bitmap of fixed size,
where a wrong hit costs work and changes nothing.  Stripes of very common prefixes are
split by their next words, so that no task has to merge a whole one.

Phrases stay within a piece of text, between two of the marks ``.,;:!?`` or line ends, and
within one language; null counts as ``und``.  Null and empty texts hold no words.
Repeated rows count as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.texts import kept_once, ship_package, windows

NO_LANGUAGE = "und"
FREQUENT = 30
LONGEST = 4
#: A phrase goes if a longer one with it occurs at least this often, in percent.
INSIDE = 80
REPORTED = 2000
#: Bits of the map of frequent phrases, and those of one row of it in Spark.
BITS, BLOCK = 1 << 27, 1 << 15
#: Words whose stripes a task holds at a time, unless one text has more.
WORDS = 1 << 21
#: Prefixes with more than this share of all words have their stripes split in so many parts.
COMMON, PARTS = 0.001, 256

#: Ends a piece of text; capitals become small letters.
MARK = b"."
CLEAN = bytes.maketrans(b",;:!?\n\v\f\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", MARK * 9 + b" abcdefghijklmnopqrstuvwxyz")

#: The next words of a stripe are joined by spaces.
STRIPES = "lang string, prefix string, part int, next string, times array<int>"


def _bits(phrases: pa.Array) -> np.ndarray:
    """The place of each phrase in the bitmap."""
    hashed = (windows(np.array([crc32(word) for word in p.encode().split(b" ")], np.uint64), p.count(" ") + 1) for p in phrases.to_pylist())
    return (np.array([h[0] for h in hashed], np.uint64) % np.uint64(BITS)).astype(np.int64)


class Vocabulary(defaultdict):
    """Numbers words from 1 on; 0 ends a piece."""

    def __init__(self):
        super().__init__(count(1).__next__, {MARK: 0})


def _stripes(
    words: list[bytes], ids: np.ndarray, prefix: int, frequent: np.ndarray | None, common: pa.Array
) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """The stripes of all prefixes of ``prefix`` words in ``ids``: prefixes, parts, next words and their counts."""
    hashes, bits = np.fromiter(map(crc32, words), np.uint64, len(words)), len(words).bit_length()
    spelled = pa.array([b"", *words[1:]], pa.binary()).cast(pa.string())
    following = ids[prefix:]
    kept = following > 0
    if prefix:
        places = windows(hashes[ids], prefix) % np.uint64(BITS)
        known = (frequent[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        kept &= known[1:] & known[:-1]
        kept &= reduce(np.logical_and, (ids[n : n + len(kept)] > 0 for n in range(prefix)))
    starts = np.flatnonzero(kept)
    following = following[starts]
    which, first = np.zeros(len(starts), np.int64), np.arange(min(1, len(starts)))
    for n in range(prefix):
        _, first, which = np.unique(which << bits | ids[starts + n], return_index=True, return_inverse=True)
    parts = [spelled.take(pa.array(ids[starts[first] + n])) for n in range(prefix)]
    prefixes = pc.binary_join_element_wise(*parts, " ") if prefix else pa.array([""] * len(first), pa.string())
    split = pc.is_in(prefixes, common).to_numpy(zero_copy_only=False)[which] if prefix else np.ones(len(which), bool)
    part = np.where(split, 1 + hashes[following].astype(np.int64) % PARTS, 0)
    entries, times = np.unique((which * (PARTS + 1) + part) << bits | following, return_counts=True)
    stripes, first = np.unique(entries >> bits, return_index=True)
    offsets = pa.array(np.append(first, len(entries)), pa.int32())
    following = spelled.take(pa.array(entries & (1 << bits) - 1))
    return (
        prefixes.take(pa.array(stripes // (PARTS + 1))),
        pa.array(stripes % (PARTS + 1), pa.int32()),
        pc.binary_join(pa.ListArray.from_arrays(offsets, following), " "),
        pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
    )


def count_stripes(documents: DataFrame, prefix: int, frequent: bytes | None, common: list[str]) -> DataFrame:
    """Stripes of every task for prefixes of ``prefix`` words; ``frequent`` is the bitmap of frequent prefixes."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if shared.value is None else np.frombuffer(shared.value, np.uint8)
        hot = pa.array(common, pa.string())
        held, numbers, size = defaultdict(list), Vocabulary(), 0

        def told() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                stripes = _stripes(list(numbers), np.concatenate([*texts, np.zeros(prefix + 1, np.int64)]), prefix, known, hot)
                columns = [pa.array([lang] * len(stripes[0]), pa.string()), *stripes]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "part", "next", "times"])

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = [*(text or "").encode().translate(CLEAN).replace(MARK, b" . ").split(), MARK]
                held[lang].append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size >= WORDS:
                    yield from told()
                    held, numbers, size = defaultdict(list), Vocabulary(), 0
        yield from told()

    return documents.select("lang", "text").mapInArrow(run, STRIPES)


def merged(stripes: DataFrame) -> DataFrame:
    """Stripes of equal prefixes merged: how often each word follows each prefix."""
    keys = ["lang", "prefix", "part"]
    # Whole stripes are shuffled; grouping by one more column afterwards needs no further shuffle.
    entries = F.arrays_zip(F.split("next", " ").alias("next"), "times")
    dealt = stripes.repartition(*keys).select(*keys, F.inline(entries).alias("next", "times"))
    return dealt.groupBy(*keys, "next").agg(F.sum("times").alias("times"))


def phrases_of(stripes: DataFrame, minimum: int = FREQUENT) -> DataFrame:
    """The frequent phrases in merged stripes: a prefix and a next word."""
    phrase = F.ltrim(F.concat_ws(" ", "prefix", "next")).alias("phrase")
    return stripes.filter(F.col("times") >= minimum).select("lang", phrase, F.col("times").alias("a"))


def bitmap(phrases: DataFrame) -> bytes:
    """A bit for every phrase, in a map of fixed size."""
    place = F.arrow_udf(lambda found: pa.array(_bits(found)), "long")("phrase")
    bits = phrases.select(place.alias("bit"))
    blocks = bits.groupBy(F.shiftright("bit", 15).alias("block")).agg(F.bitmap_construct_agg(F.col("bit") % BLOCK).alias("bits"))
    whole = bytearray(BITS // 8)
    for block, found in blocks.collect():
        whole[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = found
    return bytes(whole)


def _words(phrase: str | Column) -> Column:
    return F.split(phrase, " ")


def scored(candidates: DataFrame, totals: DataFrame) -> DataFrame:
    """Each candidate with the counts ``l`` and ``r`` of its lowest-scoring cut, and that ``score``.

    ``totals`` counts the phrases of up to three words.
    """
    words = _words("phrase")
    side = lambda cut, left: F.struct(
        F.lit(cut).alias("cut"),
        F.lit(left).alias("left"),
        F.array_join(F.slice(words, 1, cut) if left else F.slice(words, cut + 1, LONGEST), " ").alias("side"),
    )
    sides = F.array(*(side(cut, left) for cut in range(1, LONGEST) for left in (True, False)))
    cut = candidates.select("*", F.inline(F.slice(sides, F.lit(1), 2 * F.size(words) - 2)))
    counted = cut.join(totals.select("lang", F.col("phrase").alias("side"), F.col("a").alias("total")), ["lang", "side"])
    at = lambda cut, left: F.max(F.when((F.col("cut") == cut) & (F.col("left") == left), F.col("total")))
    pairs = [F.struct(at(cut, True).alias("l"), at(cut, False).alias("r"), F.lit(cut).alias("cut")) for cut in range(1, LONGEST)]
    sums = counted.groupBy("lang", "phrase", "a").agg(F.array(*pairs).alias("cuts"))
    # Products may pass 64 bits.
    score = lambda x: F.call_function("div", F.lit(2_000_000) * F.col("a").cast("decimal(20,0)"), (x.l + x.r).cast("decimal(20,0)"))
    judged = F.transform(F.filter("cuts", lambda x: x.l.isNotNull()), lambda x: F.struct(score(x).alias("score"), x.cut, x.l, x.r))
    return sums.withColumn("lowest", F.array_min(judged)).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def without_parts(candidates: DataFrame, phrases: DataFrame, inside: int = INSIDE) -> DataFrame:
    """Candidates that do not mostly occur inside one longer phrase.

    A phrase two words longer holds one that is one word longer and at least as frequent,
    so only the latter are looked at.
    """
    words = _words("phrase")
    shorter = F.array(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1))
    longer = phrases.filter(F.size(words) > 2).select("lang", F.explode(shorter).alias("phrase"), "a")
    most = longer.groupBy("lang", F.array_join("phrase", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    part = F.coalesce(100 * wide("longer") >= inside * wide("a"), F.lit(False))
    return candidates.join(most, ["lang", "phrase"], "left").filter(~part).drop("longer")


def find_collocations(documents: DataFrame, minimum: int = FREQUENT, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` best phrases of each language in ``documents`` (text, lang).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n`` all
    words of the language; ``score`` is two million times ``a`` over ``l`` plus ``r``.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = kept_once(merged(count_stripes(texts, 0, None, [])))
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    everything = sizes.agg(F.sum("n")).first()[0] or 0
    found = [phrases_of(words, minimum)]
    for prefix in range(1, LONGEST):
        # Fewer than one in COMMON, as their counts add up to no more than all words.
        common = found[-1].filter(F.col("a") > COMMON * everything).select("phrase").distinct().collect()
        stripes = count_stripes(texts, prefix, bitmap(found[-1]), [row["phrase"] for row in common])
        found.append(kept_once(phrases_of(merged(stripes), minimum)))
    phrases = reduce(DataFrame.unionByName, found[1:])
    best = scored(without_parts(phrases, phrases), reduce(DataFrame.unionByName, found[:-1]))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts of a language, so that no task ranks all phrases of a common one.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
        best = best.filter(F.col("rank") <= reported)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language in the folder's documents."""
    return find_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
