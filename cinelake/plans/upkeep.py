"""Upkeep of stored tables: merging the small files that daily appends leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.cleaning import clean_ratings
from cinelake.plans import common
from cinelake.sources.tables import SILVER_RATINGS, TableStore

# Reference SQL (DuckDB), for partitions below the size of one file: each load leaves one file in each.
COMPACT_SILVER_RATINGS_SQL = """
WITH loads AS (SELECT DISTINCT *, NULL::TIMESTAMPTZ AS delivered_at FROM raw_ratings
               UNION ALL SELECT DISTINCT item_id, user_id, rating, rated_at, delivered_at FROM rating_arrivals)
SELECT CAST(floor(item_id / 2400) AS BIGINT) AS item_id_interval, count(*) AS row_count,
       count(DISTINCT coalesce(CAST(delivered_at AS VARCHAR), 'first')) AS files_before, CAST(1 AS BIGINT) AS files_after
FROM loads GROUP BY 1
"""


def _file_counts(store: TableStore, name: str) -> DataFrame:
    """Data files per partition of the ratings table."""
    interval = F.expr("try_cast(split_part(partition, '=', 2) AS bigint)").alias("item_id_interval")
    return store.partition_files(SILVER_RATINGS).groupBy(interval).agg(F.count(F.lit(1)).alias(name))


def compact_silver_ratings(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the ratings and every later delivery as daily loads do, then merge the small files they leave.

    Returns the rows of each partition, and its data files before and after.
    """
    store = common.store_for(spark, "upkeep", store_root)
    store.append(common.silver_ratings_frame(spark, folder), SILVER_RATINGS)
    for _, delivery in common.rating_deliveries(spark, folder):
        store.append(clean_ratings(delivery), SILVER_RATINGS)
    counted = _file_counts(store, "files_before")
    # One row per partition, taken before the files change.
    before = spark.createDataFrame(counted.collect(), counted.schema)
    store.compact(SILVER_RATINGS)
    rows = store.read(SILVER_RATINGS).groupBy("item_id_interval").agg(F.count(F.lit(1)).alias("row_count"))
    for counts in (before, _file_counts(store, "files_after")):
        same = rows["item_id_interval"].eqNullSafe(counts["item_id_interval"])
        rows = rows.join(counts, same).drop(counts["item_id_interval"])
    return rows
