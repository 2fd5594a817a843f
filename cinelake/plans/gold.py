"""Gold jobs: the three rating analyses, each replacing its gold table.

The silver inputs are derived from the raw feeds in the same plan (whole-row
de-duplication and derived columns), so one run reads each raw feed once.  The
result is written with overwrite, so a rerun or a run after a failed one leaves
one copy, and is returned as read back from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import analytics
from cinelake.plans import common
from cinelake.sources import tables as T

# Reference SQL (DuckDB) pieces: the silver views as common table expressions.
SILVER_CTES = """
s_metadata AS (
  SELECT item_id, title, split(directedBy, ', ') AS directedBy, split(starring, ', ') AS starring, dateAdded,
         CASE WHEN y = '' THEN '1600' ELSE y END AS year
  FROM (SELECT DISTINCT *, regexp_extract(title, '[(]([0-9]{4})[)]', 1) AS y FROM raw_metadata) m),
s_reviews AS (SELECT DISTINCT * FROM raw_reviews),
s_ratings AS (SELECT DISTINCT * FROM raw_ratings),
s_tag_count AS (SELECT DISTINCT * FROM raw_tag_count),
s_tags AS (SELECT DISTINCT * FROM raw_tags)
"""

MOVIE_ANALYTICS_SQL = (
    "WITH "
    + SILVER_CTES
    + """,
scored AS (
  SELECT item_id, avg(CASE WHEN rating > 3 THEN 1 WHEN rating <= 3 THEN -1 END) AS avg_discrepancy,
         avg(rating) AS avg_rating
  FROM s_ratings GROUP BY item_id HAVING count(rating) >= 5),
reviewed AS (SELECT item_id, count(txt) AS num_reviews FROM s_reviews GROUP BY item_id)
SELECT r.item_id, m.title, r.avg_discrepancy, r.avg_rating, CAST(coalesce(v.num_reviews, 0) AS BIGINT) AS num_reviews
FROM scored r JOIN s_metadata m ON m.item_id = r.item_id LEFT JOIN reviewed v ON v.item_id = r.item_id
"""
)

TAG_RATINGS_OVER_YEARS_SQL = (
    "WITH "
    + SILVER_CTES
    + """
SELECT tag, year, avg(rating) AS avg_rating, count(DISTINCT item_id) AS num_movies
FROM s_tag_count JOIN s_tags USING (tag_id) JOIN s_metadata USING (item_id) JOIN s_ratings USING (item_id)
GROUP BY tag, year HAVING count(DISTINCT item_id) >= 5
"""
)

POPULAR_PEOPLE_BY_DECADE_SQL = (
    "WITH "
    + SILVER_CTES
    + """
SELECT role, name, CAST(year AS BIGINT) - CAST(year AS BIGINT) % 10 AS decade,
       count(DISTINCT item_id) AS num_movies, avg(rating) AS avg_rating
FROM (SELECT item_id, year, 'Actor' AS role, unnest(starring) AS name FROM s_metadata
      UNION ALL
      SELECT item_id, year, 'Director' AS role, unnest(directedBy) AS name FROM s_metadata) p
JOIN s_ratings USING (item_id)
GROUP BY 1, 2, 3
"""
)


def _replace(spark: SparkSession, df: DataFrame, spec: T.TableSpec, store_root: str | None) -> DataFrame:
    store = common.store_for(spark, f"gold-{spec.name}", store_root)
    store.overwrite(df, spec)
    return store.read(spec)


def movie_analytics_frame(s: common.Silver) -> DataFrame:
    return analytics.movie_analytics(s.metadata, s.ratings, s.reviews)


def tag_ratings_over_years_frame(s: common.Silver) -> DataFrame:
    return analytics.tag_ratings_over_years(s.metadata, s.ratings, s.tag_count, s.tags)


def popular_people_by_decade_frame(s: common.Silver) -> DataFrame:
    return analytics.popular_people_by_decade(s.metadata, s.ratings)


def movie_analytics(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Per movie with five or more non-null ratings: net positive share, mean, title, reviews."""
    s = common.silver_frames(spark, folder)
    return _replace(spark, movie_analytics_frame(s), T.GOLD_MOVIE_ANALYTICS, store_root)


def tag_ratings_over_years(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Mean rating and rated-movie count per tag text and release year, five movies or more."""
    s = common.silver_frames(spark, folder)
    return _replace(spark, tag_ratings_over_years_frame(s), T.GOLD_TAG_RATINGS, store_root)


def popular_people_by_decade(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Rated-movie count and mean rating per role, person and release decade."""
    s = common.silver_frames(spark, folder)
    return _replace(spark, popular_people_by_decade_frame(s), T.GOLD_PEOPLE_BY_DECADE, store_root)
