"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from cinelake.functions.columns import (
    NO_YEAR,
    bucket_index,
    bucket_start,
    decade,
    extract_year,
    is_json_object,
    json_has_key,
    landing_key,
    negative_flag,
    positive_flag,
    safe_ratio,
    split_names,
    utc_month,
)

__all__ = [
    "NO_YEAR",
    "bucket_index",
    "bucket_start",
    "decade",
    "extract_year",
    "is_json_object",
    "json_has_key",
    "landing_key",
    "negative_flag",
    "positive_flag",
    "safe_ratio",
    "split_names",
    "utc_month",
]
