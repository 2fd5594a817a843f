"""Spans of text found by detectors: one column type, and a flat report of it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]
SPANS_TYPE = "array<struct<start: long, rank: int, end: long, kind: string>>"


def as_rows(spans: Iterable[Span], kinds: list[str]) -> list[dict]:
    """Values of ``SPANS_TYPE``, by start and then in the order of ``kinds``."""
    ordered = sorted((start, kinds.index(kind), end, kind) for kind, start, end in spans)
    return [{"start": a, "rank": r, "end": b, "kind": k} for a, r, b, k in ordered]


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def report(found: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Per row of (doc_id, spans): a count per base kind, a SHA-256 of the base spans, and all spans as text.

    A span is written ``kind:start:end``; spans are joined by commas.
    """
    base = F.filter("spans", lambda s: s["kind"].isin(base_kinds))
    digest = F.sha2(_written(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(_count, base_kinds), digest, _written(F.col("spans")).alias("spans"))
