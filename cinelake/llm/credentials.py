"""Secret scan: credentials in text, found near keywords and checked where they carry a checksum.

One Aho-Corasick pass finds all keywords.  Each hit is tested by a regular expression
anchored at its place, so no expression searches the text for a keyword.  Only long
hexadecimal runs have no keyword and are searched directly.  GitHub and npm tokens end
in a checksum of the characters before it and count only when it is right.  Private key
blocks count from their first to their last line.

A null text counts as empty and has no secrets.  Every row is scanned whole and gives
one row, repeated rows included; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from zlib import crc32

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.spans import SPANS_TYPE, Span, as_rows, report
from cinelake.llm.texts import map_batches, text_column

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "checked_token", "private_key"]

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Token prefixes whose last six of 36 characters are the CRC-32 of the first thirty in base 62.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s:,-]*?-----END \1-----")


@lru_cache(1)
def _keywords() -> ahocorasick.Automaton:
    """Keywords in every mix of cases they are allowed in, with their kind and length."""
    found = ahocorasick.Automaton()
    for word in ASSIGN_WORDS:
        for letters in product(*({c, c.upper()} for c in word)):
            found.add_word("".join(letters), ("assign", len(word)))
    found.add_word("AKIA", ("access", 4))
    found.add_word("-----BEGIN ", ("private_key", 11))
    for prefix in CHECKED_PREFIXES:
        found.add_word(prefix, ("checked_token", len(prefix)))
    found.make_automaton()
    return found


def checksum(body: str) -> str:
    """CRC-32 of the characters in base 62, six digits long."""
    value, digits = crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE_62[digit] + digits
    return digits


def _confirmed(kind: str, text: str, at: int) -> tuple[int, bool] | None:
    """End of the match that starts at the keyword, and whether it passes; None without a match."""
    if kind == "assign":
        match = ASSIGN.match(text, at)
        return match and (match.end(), len(match[2]) >= 6)
    if kind == "access":
        match = ACCESS.match(text, at)
        return match and (match.end(), len(match[0]) >= 20)
    if kind == "checked_token":
        match = CHECKED.match(text, at)
        return match and (match.end(), checksum(match[1]) == match[2])
    match = PRIVATE_KEY.match(text, at)
    return match and (match.end(), True)


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text; matches of one kind never overlap, and the leftmost wins."""
    spans = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    hits = sorted((last - length + 1, kind) for last, (kind, length) in _keywords().iter(text))
    free = dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start >= free[kind] and (match := _confirmed(kind, text, start)):
            free[kind], passes = match
            if passes:
                spans.append((kind, start, free[kind]))
    return spans


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and the ``spans`` of its secrets."""

    def scan(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        for ids, texts in batches:
            yield {"doc_id": ids, "spans": [as_rows(find_secrets(text or ""), KINDS) for text in texts]}

    return map_batches(documents, ["doc_id", "text"], f"doc_id long, spans {SPANS_TYPE}", scan)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by its kind in angle brackets; nulls stay null."""
    return documents.withColumn("text", F.when(F.col("text").isNotNull(), text_column("string", masked)))


def masked(text: str) -> str:
    end, parts = 0, []
    for kind, a, b in sorted(find_secrets(text), key=lambda s: (s[1], -s[2])):
        if b > end:
            parts += [text[end:a], f"<{kind}>"] if a >= end else []
            end = b
    return "".join(parts) + text[end:] if parts else text


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of the folder: counts and a digest of the plain kinds, and all places."""
    return report(scan_secrets(spark.read.parquet(f"{folder}/documents.parquet")), BASE_KINDS)
