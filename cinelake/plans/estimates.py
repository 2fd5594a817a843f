"""Estimation jobs: sketched distinct counts, rating quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import sketches
from cinelake.plans import common


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows and estimated distinct raters per movie, cheap even for the hottest movie."""
    return sketches.approx_distinct_raters(common.raw(spark, folder, "raw_ratings"))


def approx_distinct_users_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies and estimated distinct raters per tag text."""
    # distinct (tag, movie) pairs and HLL sketches both ignore repeated raw rows
    return sketches.approx_distinct_users_per_tag(
        common.raw(spark, folder, "raw_tag_count"),
        common.raw(spark, folder, "raw_tags"),
        common.raw(spark, folder, "raw_ratings"),
    )


APPROX_RATING_QUANTILES_SQL = """
WITH m AS (SELECT DISTINCT *, regexp_extract(title, '[(]([0-9]{4})[)]', 1) AS y FROM raw_metadata),
     d AS (SELECT item_id, CAST(CASE WHEN y = '' THEN '1600' ELSE y END AS BIGINT) AS yr FROM m),
     j AS (SELECT yr - yr % 10 AS decade, rating FROM d JOIN (SELECT DISTINCT * FROM raw_ratings) r USING (item_id)),
     h AS (SELECT decade, rating, count(*) AS c FROM j WHERE rating IS NOT NULL GROUP BY 1, 2),
     cum AS (SELECT decade, rating,
                    sum(c) OVER (PARTITION BY decade ORDER BY rating ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                      AS cum,
                    sum(c) OVER (PARTITION BY decade) AS n FROM h),
     q AS (SELECT decade, max(n) AS n, min(CASE WHEN cum * 100 >= n * 50 THEN rating END) AS p50,
                  min(CASE WHEN cum * 100 >= n * 90 THEN rating END) AS p90 FROM cum GROUP BY decade)
SELECT dd.decade, CAST(coalesce(q.n, 0) AS BIGINT) AS num_ratings, q.p50, q.p90
FROM (SELECT DISTINCT decade FROM j) dd LEFT JOIN q ON dd.decade IS NOT DISTINCT FROM q.decade
"""


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th-percentile rating per release decade."""
    return sketches.rating_quantiles(
        common.silver_metadata_frame(spark, folder), common.silver_ratings_frame(spark, folder)
    )


HEAVY_HITTER_ITEMS_SQL = """
SELECT item_id, count(*) AS approx_rows, count(*) / (SELECT count(*) FROM raw_ratings) AS share
FROM raw_ratings GROUP BY item_id HAVING count(*) * 100 >= (SELECT count(*) FROM raw_ratings)
"""


def heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with at least one percent of all rating rows: the keys that skew joins."""
    return sketches.heavy_hitters(common.raw(spark, folder, "raw_ratings"))
