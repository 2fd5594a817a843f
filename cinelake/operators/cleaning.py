"""Silver cleaning: whole-row de-duplication plus derived columns.

De-duplication compares entire raw rows (null equals null), never keys: two
different rows of one item both survive, and every delivered column takes part.
Spark plans each as a partial distinct on the map side, one shuffle hashed on all
columns, and a final distinct, so a hot item or an exact row copied many times is
reduced before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinelake.functions.columns import (
    RATING_INTERVAL_WIDTH,
    REVIEW_RANGE_WIDTH,
    bucket_index,
    bucket_start,
    extract_year,
    split_names,
)


def clean_metadata(raw: DataFrame) -> DataFrame:
    """Distinct metadata rows with ``year`` derived and both credit lists split."""
    return raw.dropDuplicates().withColumns(
        {
            "directedBy": split_names("directedBy"),
            "starring": split_names("starring"),
            "year": extract_year("title"),
        }
    )


def clean_reviews(raw: DataFrame, width: int = REVIEW_RANGE_WIDTH) -> DataFrame:
    """Distinct reviews with the lower bound of their id range (the partition column)."""
    return raw.dropDuplicates().withColumn("item_id_range", bucket_start("item_id", width))


def clean_ratings(raw: DataFrame, width: int = RATING_INTERVAL_WIDTH) -> DataFrame:
    """Distinct rating events with the ordinal of their id interval (the partition column)."""
    return raw.dropDuplicates().withColumn("item_id_interval", bucket_index("item_id", width))


def clean_tag_count(raw: DataFrame, width: int = RATING_INTERVAL_WIDTH) -> DataFrame:
    """Distinct movie-to-tag links with the ordinal of their id interval."""
    return raw.dropDuplicates().withColumn("item_id_interval", bucket_index("item_id", width))


def clean_tags(raw: DataFrame) -> DataFrame:
    """Distinct rows of the tag dictionary; texts are kept exactly."""
    return raw.dropDuplicates()
