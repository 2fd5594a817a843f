"""Column expressions used by the cleaning, analytics and extraction jobs.

Each function returns a ``Column`` made only of built-in Spark expressions, so the
work stays inside whole-stage code generation.  Integer arithmetic is used for the
bucket columns so ids beyond 2**53 bucket exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year in parentheses: "(" then exactly four ASCII digits then ")".
YEAR_IN_PARENS = r"[(]([0-9]{4})[)]"
# Year given to titles that carry no parenthesised four-digit year.
NO_YEAR = "1600"
# Separator between names in the raw director and cast strings.
NAME_SEPARATOR = ", "
# Width of the review id ranges and of the rating and tag-link id intervals.
REVIEW_RANGE_WIDTH = 1000
RATING_INTERVAL_WIDTH = 2400
# A rating above this is positive; at or below it, negative.
POSITIVE_ABOVE = 3
# Landing key of an extracted page range: prefix, date folders, file name parts.
LANDING_PREFIX = "tmdb/movies/"
LANDING_DATE_FORMAT = "yyyy/MM/dd"
LANDING_FILE_PREFIX = "/filmes_"
LANDING_FILE_SUFFIX = ".json"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_year(title: str | Column, default: str = NO_YEAR) -> Column:
    """First parenthesised four-digit year of a title, as text.

    ``default`` when the title has none (a range such as ``(2006-2007)``, a bare
    year, a two-digit year); null when the title is null.
    """
    found = F.regexp_extract(_col(title), YEAR_IN_PARENS, 1)
    return F.when(found == "", F.lit(default)).otherwise(found)


def split_names(names: str | Column) -> Column:
    """Split a joined name list on comma plus one space, keeping every element.

    ``""`` gives ``[""]``, ``"a,b"`` stays one name and null stays null.
    """
    return F.split(_col(names), NAME_SEPARATOR, -1)


def bucket_start(item_id: str | Column, width: int = REVIEW_RANGE_WIDTH) -> Column:
    """Lower bound of the id's range: ``floor(id / width) * width`` (-1 gives -width)."""
    c = _col(item_id)
    return c - F.pmod(c, F.lit(width))


def bucket_index(item_id: str | Column, width: int = RATING_INTERVAL_WIDTH) -> Column:
    """Ordinal of the id's interval: ``floor(id / width)``, rounding toward minus infinity."""
    c = _col(item_id)
    return F.call_function("div", c - F.pmod(c, F.lit(width)), F.lit(width))


def decade(year: str | Column) -> Column:
    """Decade of a year held as text; null or non-numeric text gives null."""
    y = _col(year).try_cast("bigint")
    return y - F.pmod(y, F.lit(10))


def positive_flag(rating: str | Column, cut: float = POSITIVE_ABOVE) -> Column:
    """1 for a rating above ``cut``, else 0 (null gives 0)."""
    return F.when(_col(rating) > cut, 1).otherwise(0)


def negative_flag(rating: str | Column, cut: float = POSITIVE_ABOVE) -> Column:
    """1 for a rating at or below ``cut``, else 0 (null gives 0)."""
    return F.when(_col(rating) <= cut, 1).otherwise(0)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def landing_key(run_date: str | Column, start_page: str | Column, end_page: str | Column) -> Column:
    """Object key of one landed page range: prefix, run date folders, range file name."""
    return F.concat(
        F.lit(LANDING_PREFIX),
        F.date_format(_col(run_date), LANDING_DATE_FORMAT),
        F.lit(LANDING_FILE_PREFIX),
        _col(start_page).cast("string"),
        F.lit("_"),
        _col(end_page).cast("string"),
        F.lit(LANDING_FILE_SUFFIX),
    )


def utc_month(ts: str | Column) -> Column:
    """Calendar month of an instant in UTC as ``yyyy-MM``, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyy-MM")


# An object's closing brace followed only by white space: nothing trails the document.
OBJECT_END = r"[}]\s*$"


def is_json_object(text: str | Column) -> Column:
    """True when the text parses completely as one JSON object; false otherwise, never null.

    The key listing fails on cut or non-object text.  The closing-brace test and the
    count of values reject text that continues after a complete object.
    """
    c = _col(text)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(c).isNotNull() & c.rlike(OBJECT_END) & alone, F.lit(False))


def json_has_key(text: str | Column, key: str) -> Column:
    """True when the text is a JSON object whose outermost level holds ``key``."""
    return F.coalesce(F.array_contains(F.json_object_keys(_col(text)), key), F.lit(False))
