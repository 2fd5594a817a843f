"""Personal data: plain identifiers, and the terms that give them away.

Mail addresses, IP addresses, payment cards and phone numbers are found by their form.
Each different value is a protected entity.  Every word in the sentence of an entity is
then weighed by how much it reveals of it over the whole corpus.  The pointwise mutual
information of word and entity falls short of the information that the entity itself
carries by -log p(entity | word), so the word reveals the entity when that probability
reaches ``disclosure``.  It is smoothed by the number of different contexts: a word
capitalised inside a sentence, likely a name, can reveal an entity that occurs once, and
other words need three contexts.  Repeated passages count as one context, so copies alone add no evidence.
Revealing words are spans of kind ``term`` wherever they occur.
``redact_personal_data`` removes both from the texts.

A null text counts as empty.  Rows that repeat a ``doc_id`` with another text share the
terms found in either.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.near_copies import text_id
from cinelake.llm.spans import SPANS_TYPE, Span, as_rows, report
from cinelake.llm.texts import kept_once, map_batches, set_apart

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "term"]
DISCLOSURE = 0.75
#: Contexts without the entity that are assumed beside those seen, for capitalised and for other words.
NAME_DOUBT, WORD_DOUBT = 0.25, 1.0
#: Size of the bit set that preselects terms in tasks (8 MB); exact comparisons follow.
BITS = 1 << 26
#: Bits in one value of Spark's bitmap aggregate.
BITMAP = 1 << 15

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A match never starts inside a run of digits, so long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
SENTENCE_END = re.compile(r"[.!?](?=\s)|[\n。！？]")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at = free = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free and LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (match := DOMAIN.match(text, at + 1)):
            yield "email", start, match.end()
            free = match.end()
        at = max(at + 1, free)


def find_identifiers(text: str) -> list[Span]:
    """Identifiers by their form; of one kind the leftmost wins, and matches that fail a test are dropped."""
    spans = list(_emails(text))
    if DIGIT.search(text):
        for match in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
                spans.append(("ip", *match.span()))
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *match.span()))
        for match in PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                spans.append(("phone", *match.span()))
    return spans


def _contexts(text: str, spans: list[Span]) -> list[dict]:
    """Each entity with the words of its sentence, up to the entities next to it; ``place`` tells contexts apart.

    A word thus belongs to two entities at most, however many a sentence lists.
    """
    ordered = sorted((start, end) for _, start, end in spans)
    before = [0, *(end for _, end in ordered)]
    after = [*(start for start, _ in ordered[1:]), len(text)]
    found = []
    for (start, end), low, high in zip(ordered, before, after, strict=False):
        *earlier, near = SENTENCE_END.split(text[low:start])
        words = WORD.findall(near)
        # The first word of a sentence is capitalised whatever it is.
        first = len(words[:1]) if earlier or not low else 0
        words += WORD.findall(SENTENCE_END.split(text[end:high], maxsplit=1)[0])
        named = {w.lower() for w in words[first:] if w[0].isupper()}
        terms = sorted(Counter(w.lower() for w in words).items())
        place = crc32(" ".join(term for term, _ in terms).encode())
        terms = [{"term": term, "n": n, "named": term in named} for term, n in terms]
        found.append({"entity": text[start:end].lower(), "place": place, "terms": terms})
    return found


def find_entities(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the ``spans`` of its identifiers and their ``contexts``."""

    def find(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        for ids, texts in batches:
            found = [find_identifiers(text or "") for text in texts]
            yield {
                "doc_id": ids,
                "spans": [as_rows(spans, KINDS) for spans in found],
                "contexts": [_contexts(text or "", spans) for text, spans in zip(texts, found, strict=True)],
            }

    contexts = "array<struct<entity: string, place: long, terms: array<struct<term: string, n: long, named: boolean>>>>"
    return map_batches(documents, ["doc_id", "text"], f"doc_id long, spans {SPANS_TYPE}, contexts {contexts}", find)


def _term_bits(terms: DataFrame) -> bytes:
    """Bit set of the terms; ``BITS`` bits reach the driver at most, however many terms there are."""
    bit = F.crc32(F.encode("term", "UTF-8")) % BITS
    part = F.bitmap_construct_agg(bit % BITMAP).alias("bits")
    bits = bytearray(BITS // 8)
    for row in terms.groupBy(F.floor(bit / BITMAP).alias("part")).agg(part).collect():
        bits[row.part * BITMAP // 8 : (row.part + 1) * BITMAP // 8] = row.bits
    return bytes(bits)


def _selected(words: Iterable[str], bits: bytes) -> set[str]:
    """The different words that the bit set may hold."""
    codes = ((w, crc32(w.encode("utf-8", "replace")) % BITS) for w in set(words))
    return {w for w, code in codes if bits[code >> 3] >> (code & 7) & 1}


def count_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, n): occurrences in all texts of at least the given terms, summed per batch first."""
    bits = _term_bits(terms)

    def count(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        for (texts,) in batches:
            n: Counter[str] = Counter()
            for text in texts:
                n.update(map(str.lower, WORD.findall(text or "")))
            found = sorted(_selected(n, bits))
            yield {"term": found, "n": [n[term] for term in found]}

    return map_batches(documents, ["text"], "term string, n long", count).groupBy("term").agg(F.sum("n").alias("n"))


def revealing_terms(documents: DataFrame, entities: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """(term): words that reveal an entity of ``entities``, by their counts in ``documents``."""
    near = entities.select(F.explode("contexts").alias("c")).select("c.entity", "c.place", F.inline("c.terms"))
    sums = F.sum("n").alias("n"), F.max("named").alias("named")
    together = near.groupBy("entity", "term", "place").agg(*sums)
    together = together.groupBy("entity", "term").agg(
        F.sum("n").alias("together"), F.count(F.lit(1)).alias("places"), F.max("named").alias("named")
    )
    certain = F.col("places") / (F.col("places") + F.when(F.col("named"), NAME_DOUBT).otherwise(WORD_DOUBT))
    # Words with too few contexts cannot reach the threshold, whatever their count elsewhere.
    possible = kept_once(together.select("term", "together", certain.alias("certain")).filter(certain >= disclosure))
    if possible.isEmpty():
        return possible.select("term")
    weighed = possible.join(count_terms(documents, possible), "term")
    # A word between two mentions of an entity is near both, but occurs once.
    share = F.least(F.lit(1.0), F.col("together") / F.col("n"))
    return weighed.filter(share * F.col("certain") >= disclosure).select("term").distinct()


def mark_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, marked): the spans of the given terms in each document that has any."""
    bits = _term_bits(terms)

    def mark(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        for ids, texts in batches:
            found: dict[str, list] = {"doc_id": [], "term": [], "start": [], "end": []}
            for i, text in zip(ids, texts, strict=True):
                selected = _selected(map(str.lower, WORD.findall(text or "")), bits)
                for match in WORD.finditer(text) if selected else ():
                    if (term := match[0].lower()) in selected:
                        for name, value in zip(found, (i, term, *match.span()), strict=True):
                            found[name].append(value)
            yield found

    found = map_batches(documents, ["doc_id", "text"], "doc_id long, term string, start long, end long", mark)
    span = F.struct("start", F.lit(KINDS.index("term")).alias("rank"), "end", F.lit("term").alias("kind"))
    return found.join(terms, "term", "left_semi").groupBy("doc_id").agg(F.collect_set(span).alias("marked"))


def find_personal_data(documents: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Per row: ``doc_id`` and the ``spans`` of its identifiers and revealing terms."""
    entities = kept_once(find_entities(documents))
    terms = kept_once(revealing_terms(documents, entities, disclosure))
    if terms.isEmpty():
        return entities.select("doc_id", "spans")
    marked = mark_terms(documents, terms).withColumnRenamed("doc_id", "marked_id")
    every = F.array_sort(F.concat("spans", F.coalesce("marked", F.array().cast(SPANS_TYPE))))
    joined = entities.join(marked, F.col("doc_id").eqNullSafe(F.col("marked_id")), "left")
    return joined.select("doc_id", every.alias("spans"))


def redacted(text: str, spans: list[dict]) -> str:
    """The text with the kind of each span in its place; spans that overlap are replaced together."""
    end, parts = 0, []
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"<{span['kind']}>"]
        end = max(end, span["end"])
    return "".join(parts) + text[end:]


def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array([redacted(text, found) if text and found else text for text, found in rows], pa.string())


def redact_personal_data(documents: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``documents`` with identifiers and revealing terms in ``text`` replaced by their kind; nulls stay null."""
    # Spans belong to a text, and rows with the same number may have different ones.
    found = find_personal_data(documents.select(text_id().alias("doc_id"), "text"), disclosure)
    found = found.filter(F.size("spans") > 0).dropDuplicates(["doc_id"])
    found = found.select(F.col("doc_id").alias("redacted_id"), F.col("spans").alias("redacted_spans"))
    rows, columns = set_apart(documents, "text")
    joined = rows.join(found, text_id() == F.col("redacted_id"), "left")
    return joined.withColumn("text", F.arrow_udf(_redacted, "string")("text", "redacted_spans")).select(columns)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document of the folder: counts and a digest of the identifiers, and all places."""
    return report(find_personal_data(spark.read.parquet(f"{folder}/documents.parquet")), BASE_KINDS)
