"""Near copies: classes of documents whose texts agree for the most part, word by word.

A text is a list of five-word windows, each labelled with how often it occurred before.  A
banded alignment of two texts finds the windows that both have at about the same place and
in the same order.  The texts are linked if these windows, or the words in them, are at
least ``SIMILARITY`` of the longer text.  Capitals and punctuation make no difference.
Classes are the connected texts.  No link is left out:

1. Windows of all texts are dealt by their hash, to find those that several texts have.  A
   text has links only if such windows make up enough of it; few other texts do.
2. Order MinHash connects most copies.  Every sketch takes the ``PICKED`` windows that come
   first under one hash function, in the order they have in the text.  Each text is compared
   with one other, drawn from those it shares most sketches with.
3. The keys of a text are its rarest shared windows: so many that the others are too few for
   a link.  Linked texts therefore have a key in common.  Texts with a common key that are not
   connected yet are compared, first with a few leaders of the key, then with each other.

Texts that are connected are never compared again, so a large group of copies costs a few
comparisons for each.  Each step stores its results, so plans stay short.

Equal texts are one text throughout.  Texts are told apart by 64-bit hashes.  A null text
counts as empty, and all texts without words are alike.  Texts of fewer than five words
are one window.  A class is named after its smallest document number; rows without a
number are classed like others.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.texts import MIX, kept_once, map_batches, set_apart, small, windows, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches of a text and windows in each.
SKETCHES, PICKED = 12, 3
#: Texts of a key that all others with the key are compared with first.
LEADERS = 3
#: Pairs of texts that one task compares.
PAIRS = 2_000
#: Characters of text whose windows are counted together (about four million), and texts dealt at once.
SLICE, DEALT = 24_000_000, 1_000
#: Bits of a rank that hold the window; those above hold the number of texts that have it.
WINDOW_BITS = 48

MARKS = punctuation.encode()


@lru_cache(1)
def _functions() -> np.ndarray:
    """Odd multipliers, one for each hash function."""
    drawn = np.random.default_rng(7).integers(1, 2**63, SKETCHES, np.uint64)
    return drawn * np.uint64(2) + np.uint64(1)


def _hashed(values: np.ndarray) -> np.ndarray:
    mixed = values[None, :] * _functions()[:, None]
    return (mixed ^ (mixed >> np.uint64(32))) * MIX


def _words(text: str | None) -> np.ndarray:
    """One number per word, without capitals and punctuation unless the text has nothing else."""
    text = (text or "").lower()
    plainer = text.encode("utf-8", "replace").translate(None, MARKS).decode()
    return word_hashes(text if plainer.isspace() or not plainer else plainer)


def labelled_windows(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the text in order, plain and labelled with their earlier occurrences."""
    return _labelled(_words(text))


def _labelled(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    plain = windows(words, min(SHINGLE, max(1, len(words)))) if len(words) else np.zeros(1, np.uint64)
    order = np.argsort(plain, kind="stable")
    ordered = plain[order]
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    if first.all():
        return plain, plain
    place = np.arange(len(plain))
    earlier = np.empty(len(plain), np.uint64)
    earlier[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return plain, plain ^ (earlier * MIX)


def sketches(labelled: np.ndarray) -> np.ndarray:
    """One number per sketch of a text's labelled windows, from the picked ones in text order."""
    if len(labelled) <= PICKED:
        picked = np.tile(labelled, (SKETCHES, 1))
    else:
        places = np.argpartition(_hashed(labelled), PICKED, axis=1)[:, :PICKED]
        picked = labelled[np.sort(places, axis=1)]
    value = np.arange(SKETCHES, dtype=np.uint64)
    for k in range(picked.shape[1]):
        value = (value ^ picked[:, k]) * MIX
        value ^= value >> np.uint64(31)
    return value.astype(np.int64)


def _rising(places: np.ndarray) -> np.ndarray:
    """Indices of a longest rising run of places, not necessarily adjacent."""
    if len(places) < 2 or (places[1:] > places[:-1]).all():
        return np.arange(len(places))
    tops: list[int] = []
    ends: list[int] = []
    before = np.full(len(places), -1)
    for n, place in enumerate(places.tolist()):
        at = int(np.searchsorted(tops, place)) if tops and tops[-1] >= place else len(tops)
        before[n] = ends[at - 1] if at else -1
        tops[at : at + 1], ends[at : at + 1] = [place], [n]
    chain, n = [], ends[-1]
    while n >= 0:
        chain.append(n)
        n = before[n]
    return np.array(chain[::-1])


def alignment(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """How much two texts have in common in the same order, within a band of places.

    This is the largest of three shares: of all their windows, of their different windows,
    and of the words of the longer text, counting those inside common windows of both.
    """
    (plain_a, own_a), (plain_b, own_b) = a, b
    longer = max(len(own_a), len(own_b))
    _, in_a, in_b = np.intersect1d(own_a, own_b, assume_unique=True, return_indices=True)
    order = np.argsort(in_a)
    in_a, in_b = in_a[order], in_b[order]
    band = np.abs(in_a - in_b) <= (1 / SIMILARITY - 1) * longer + SHINGLE
    in_a, in_b = in_a[band], in_b[band]
    rising = _rising(in_b)
    chain, chain_b = in_a[rising], in_b[rising]
    if not len(chain):
        return 0.0
    share = lambda common, one, other: common / (one + other - common)
    found = share(len(chain), len(own_a), len(own_b))
    if plain_a is not own_a or plain_b is not own_b:
        found = max(found, share(*(len(np.unique(x)) for x in (plain_a[chain], plain_a, plain_b))))
    # Texts of one window may have fewer words than a window holds.
    inside = SHINGLE + np.minimum(np.minimum(np.diff(chain), np.diff(chain_b)), SHINGLE).sum()
    return max(found, inside / (longer + SHINGLE - 1)) if longer > 1 else found


def _least_shared(plain: np.ndarray, own: np.ndarray) -> int:
    """Fewest windows that a text has in common with any text it is linked to, or less."""
    different = len(own) if plain is own else len(np.unique(plain))
    return max(1, int(SIMILARITY * min((len(own) + SHINGLE - 1) / SHINGLE, different)))


def _enough(plain: np.ndarray, own: np.ndarray, common: np.ndarray) -> bool:
    """Whether a text may be linked to one that has at most the ``common`` windows (a mask) of it."""
    places = np.flatnonzero(common)
    if not len(places):
        return False
    least = SIMILARITY - 1e-9
    inside = SHINGLE + np.minimum(np.diff(places), SHINGLE).sum()
    if inside >= least * (len(own) + SHINGLE - 1):
        return True
    return plain is not own and len(np.unique(plain[places])) >= least * len(np.unique(plain))


def link_keys(plain: np.ndarray, own: np.ndarray, ranks: np.ndarray, bits: int) -> np.ndarray:
    """The lowest of the text's ``ranks``, so many that windows of the others are too few for a link.

    ``ranks`` belong to the windows that other texts have too, known by ``bits`` of their
    hashes.  Two linked texts have a key in common: the lowest rank of their common windows.
    """
    ranks = np.unique(ranks)
    known, wanted = ranks & np.uint64(2**WINDOW_BITS - 1), own & np.uint64(2**bits - 1)
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, wanted, sorter=order), len(known) - 1)]
    place = np.where(known[at] == wanted, at, -1)
    fewest, most = 0, len(ranks)
    while fewest < most:
        middle = (fewest + most) // 2
        if _enough(plain, own, place >= middle):
            fewest = middle + 1
        else:
            most = middle
    return ranks[:fewest]


def _shared_windows(rows: DataFrame, slices: int) -> DataFrame:
    """Per text with enough windows that other texts have too for a link: the ranks of these windows.

    Every text that has a window gets the same rank for it; windows of few texts rank lowest.
    """
    bits = np.uint64(slices.bit_length() - 1)

    def deal(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        portions = ((ids[n : n + DEALT], texts[n : n + DEALT]) for ids, texts in batches for n in range(0, len(ids), DEALT))
        for ids, texts in portions:
            once = dict(zip(ids, texts, strict=True))
            found = [labelled_windows(text) for text in once.values()]
            sizes = [len(own) for _, own in found]
            hashes = np.concatenate([own for _, own in found])
            dealt = (hashes & np.uint64(slices - 1)).astype(np.uint16)
            order = np.argsort(dealt, kind="stable")
            columns = {
                "texts": np.repeat(np.fromiter(once, np.int64, len(once)), sizes)[order],
                "least": np.repeat(np.array([min(_least_shared(*x), 65535) for x in found], np.uint16), sizes)[order],
                "hashes": (hashes >> bits).astype(np.uint32)[order],
            }
            used, starts = np.unique(dealt[order], return_index=True)
            ends = [*starts[1:], len(order)]
            cut = {name: [x[a:b].tobytes() for a, b in zip(starts, ends, strict=True)] for name, x in columns.items()}
            yield {"slice": used.tolist(), **cut}

    def meet(table: pa.Table) -> pa.Table:
        texts, least, hashes = (
            np.frombuffer(b"".join(table[name].to_pylist()), kind)
            for name, kind in (("texts", np.int64), ("least", np.uint16), ("hashes", np.uint32))
        )
        order = np.lexsort((texts, hashes))
        texts, least, hashes = texts[order], least[order], hashes[order]
        # Rows with equal texts count once.
        once = np.r_[True, (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])]
        texts, least, hashes = texts[once], least[once], hashes[once]
        place = np.cumsum(np.r_[False, hashes[1:] != hashes[:-1]])
        counts = np.bincount(place)
        shared = np.flatnonzero(counts[place] > 1)
        shared = shared[np.argsort(texts[shared], kind="stable")]
        windows = hashes[shared].astype(np.uint64) << bits | np.uint64(table["slice"][0].as_py())
        ranks = np.minimum(counts[place[shared]], 65535).astype(np.uint64) << np.uint64(WINDOW_BITS) | windows
        ids, starts = np.unique(texts[shared], return_index=True)
        ends = [*starts[1:], len(shared)]
        found = [ranks[a:b].tobytes() for a, b in zip(starts, ends, strict=True)] if len(ids) else []
        return pa.table({"text_id": ids, "least": least[shared][starts].astype(np.int32), "ranks": pa.array(found, pa.binary())})

    dealt = map_batches(rows, ["text_id", "text"], "slice int, texts binary, least binary, hashes binary", deal)
    met = dealt.groupBy("slice").applyInArrow(meet, "text_id long, least int, ranks binary")
    whole = met.groupBy("text_id").agg(F.collect_list("ranks").alias("ranks"), F.sum(F.octet_length("ranks") / 8).alias("n"), F.max("least").alias("least"))
    return kept_once(whole.filter("n >= least").select("text_id", "ranks"))


def _keyed(contents: DataFrame, slices: int) -> DataFrame:
    """Per text (text_id, text, ranks) that may have links: its words, numbers of windows, sketches and keys."""
    bits = WINDOW_BITS - 16 + slices.bit_length() - 1

    def key(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        for ids, texts, shared in batches:
            out: dict[str, list] = {name: [] for name in ("text_id", "size", "different", "words", "sketches", "keys")}
            for text_id, text, ranks in zip(ids, texts, shared, strict=True):
                words = _words(text)
                plain, own = _labelled(words)
                keys = link_keys(plain, own, np.frombuffer(b"".join(ranks), np.uint64), bits)
                if len(keys):
                    different = len(own) if plain is own else len(np.unique(plain))
                    packed = words.astype(np.uint32).tobytes()
                    values = (text_id, len(own), different, packed, sketches(own), keys.astype(np.int64))
                    for column, value in zip(out.values(), values, strict=True):
                        column.append(value)
            yield out

    schema = "text_id long, size int, different int, words binary, sketches array<long>, keys array<long>"
    return kept_once(map_batches(contents, ["text_id", "text", "ranks"], schema, key))


def _components(links: DataFrame) -> DataFrame:
    """(label, component): the smallest label that each one in ``links`` (a, b) is connected to.

    Every label takes the smallest one among its neighbours, and then that one's own, until
    nothing changes.
    """
    edges = kept_once(links.union(links.select("b", "a")).distinct())
    found = kept_once(edges.groupBy(F.col("a").alias("label")).agg(F.least("label", F.min("b")).alias("component")))
    while True:
        of = lambda name: found.select(F.col("label").alias(name), F.col("component").alias("onward"))
        near = edges.join(of("b"), "b").groupBy(F.col("a").alias("label")).agg(F.min("onward").alias("near"))
        lower = found.join(near, "label").select("label", "component", F.least("component", "near").alias("lower"))
        jumped = lower.join(of("lower"), "lower").select("label", F.col("component").alias("before"), F.least("lower", "onward").alias("component"))
        found = kept_once(jumped)
        if found.filter("component != before").isEmpty():
            return found.select("label", "component")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after connecting the labels ``a`` and ``b`` of each link."""
    if links.isEmpty():
        return labels
    merged = _components(links.select("a", "b"))
    return kept_once(labels.join(merged, "label", "left").select("text_id", F.coalesce("component", "label").alias("label")))


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The labels ``a`` and ``b`` of the pairs (left, right, a, b) whose texts are alike."""

    def compare(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        parsed = lambda words: _labelled(np.frombuffer(words, np.uint32).astype(np.uint64))
        for *columns, a, b in batches:
            alike = []
            for left, right, left_words, right_words in zip(*columns, strict=True):
                # The result must not depend on which of the two leads.
                one, other = (left_words, right_words) if left < right else (right_words, left_words)
                alike.append(alignment(parsed(one), parsed(other)) >= SIMILARITY)
            yield {name: [x for x, kept in zip(found, alike, strict=True) if kept] for name, found in (("a", a), ("b", b))}

    pairs = kept_once(pairs)

    def side(name: str) -> DataFrame:
        used = small(pairs.select(F.col(name).alias("text_id")).distinct(), 500_000)
        return texts.join(used, "text_id", "left_semi").select(F.col("text_id").alias(name), F.col("words").alias(f"{name}_words"))

    # A leader has many pairs, so they are spread by the other text.
    rows = pairs.join(side("left"), "left").repartition(pairs.count() // PAIRS + 1, "right").join(side("right"), "right")
    return kept_once(map_batches(rows, ["left", "right", "left_words", "right_words", "a", "b"], "a long, b long", compare))


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``pairs`` whose texts are not connected yet, with the labels of both sides as ``a`` and ``b``."""
    side = lambda text, label: labels.select(F.col("text_id").alias(text), F.col("label").alias(label))
    return pairs.join(side("left", "a"), "left").join(side("right", "b"), "right").filter("a != b")


def _nearest(texts: DataFrame) -> DataFrame:
    """Every text (right) with one (left) that leads most of the groups of texts with a common sketch."""
    members = texts.select("text_id", F.explode("sketches").alias("group"))
    drawn = F.min_by("text_id", F.xxhash64("text_id", "group")).alias("left")
    met = members.join(members.groupBy("group").agg(drawn), "group").withColumnRenamed("text_id", "right").filter("left != right")
    pairs = met.groupBy("left", "right").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("right").agg(F.max_by("left", F.struct("n", "left")).alias("left"))


def _members(texts: DataFrame) -> DataFrame:
    """The texts of every key (group) that several have; of keys with the same texts, one."""
    members = texts.select("text_id", F.explode("keys").alias("group")).repartition("group")
    alike = [F.bit_xor(F.xxhash64("text_id", F.lit(n))).alias(f"h{n}") for n in range(2)]
    groups = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *alike).filter("n > 1")
    chosen = members.join(groups.groupBy("n", "h0", "h1").agg(F.min("group").alias("group")), "group", "left_semi")
    return kept_once(chosen.join(texts.select("text_id", "size", "different"), "text_id"))


def _divided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of groups that are not connected yet, with their label and the most frequent one of the group."""
    labelled = members.select("text_id", "size", "different", "group").join(labels, "text_id")
    counts = labelled.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n"))
    groups = counts.groupBy("group").agg(F.count(F.lit(1)).alias("labels"), F.max_by("label", F.struct("n", "label")).alias("most"))
    return kept_once(labelled.join(groups.filter("labels > 1").select("group", "most"), "group"))


def _unmet(members: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (left, right) of a member and another of the same group that are not connected, if their sizes allow a link."""
    names = ("text_id", "size", "different", "label")
    others = others.select("group", *(F.col(name).alias(f"other_{name}") for name in names))
    near = lambda name, more: (F.least(name, f"other_{name}") + more) >= (SIMILARITY - 1e-9) * (F.greatest(name, f"other_{name}") + more)
    met = members.join(others, "group").filter(F.col("label") != F.col("other_label"))
    met = met.filter(near("size", SHINGLE - 1) | near("different", 0))
    return met.select(F.col("other_text_id").alias("left"), F.col("text_id").alias("right")).distinct()


def _leaders(members: DataFrame) -> DataFrame:
    """A few members of each group, drawn by hashes of the texts, so that groups with the same texts have the same leaders."""
    drawn = [F.min_by("text_id", F.xxhash64("text_id", F.lit(n))) for n in range(LEADERS)]
    leaders = members.groupBy("group").agg(F.array_distinct(F.array(*drawn)).alias("text_id"))
    return members.join(leaders.select("group", F.explode("text_id").alias("text_id")), ["group", "text_id"], "left_semi")


def text_id() -> Column:
    """Hash that equal texts share; a null text is an empty one."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _row_key(number: str) -> Column:
    """Rows with the same number and the same text share it."""
    return F.xxhash64(number, "text_id")


def near_copy_classes(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): ``doc_id``, ``text_id``, ``class_id`` and ``component``.

    ``class_id`` is the smallest number in the class, and null if no document of it has
    one.  ``component`` tells classes apart in any case.
    """
    rows = documents.select("doc_id", "text", text_id().alias("text_id"))
    numbered = kept_once(rows.select("doc_id", "text_id"))
    texts = numbered.groupBy("text_id").agg(F.min("doc_id").alias("first_id"))
    characters = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = 2 ** min(16, max(6, (characters // SLICE).bit_length()))
    shared = _shared_windows(rows, slices)
    # One row of each text that may have links.
    chosen = small(texts.join(shared, "text_id", "left_semi").select(_row_key("first_id").alias("row_key")), 500_000)
    contents = rows.withColumn("row_key", _row_key("doc_id")).join(chosen, "row_key", "left_semi")
    contents = contents.select("text_id", "text").dropDuplicates(["text_id"])
    keyed = _keyed(contents.join(shared, "text_id"), slices)
    labels = keyed.select("text_id", F.col("text_id").alias("label"))
    labels = _joined(labels, _compared(_apart(_nearest(keyed), labels), keyed))
    members = _divided(_members(keyed), labels)
    labels = _joined(labels, _compared(_apart(_unmet(members, _leaders(members)), labels), keyed))
    members = _divided(members, labels)
    # Texts outside the largest part of a group meet all others; those within it are connected.
    labels = _joined(labels, _compared(_apart(_unmet(members.filter("label != most"), members), labels), keyed))
    placed = texts.join(labels, "text_id", "left")
    placed = kept_once(placed.select("text_id", "first_id", F.coalesce("label", "text_id").alias("component")))
    classes = placed.groupBy("component").agg(F.min("first_id").alias("class_id"))
    columns = ["doc_id", "text_id", "class_id", "component"]
    return numbered.join(placed.join(classes, "component"), "text_id").select(columns)


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One row of each class of ``documents``: the one with the smallest number, numbered rows first."""
    row = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "text_id")
    kept = near_copy_classes(documents).groupBy("component").agg(F.min(row).alias("kept"))
    kept = kept.select("kept.*").select(_row_key("doc_id").alias("row_key"))
    rows, columns = set_apart(documents, "doc_id", "text")
    keyed = rows.withColumn("text_id", text_id()).withColumn("row_key", _row_key("doc_id"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select(columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document of the folder."""
    return near_copy_classes(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "class_id")
