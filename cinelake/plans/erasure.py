"""Erasing the ratings of users who asked for it, from silver, from gold and from disk."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans import common, medallion
from cinelake.plans.gold import MOVIE_ANALYTICS_SQL, POPULAR_PEOPLE_BY_DECADE_SQL, TAG_RATINGS_OVER_YEARS_SQL
from cinelake.sources import tables as T
from cinelake.sources.tables import TableStore

CHANGED = (T.SILVER_RATINGS, *T.GOLD_TABLES)

_ALL_RATINGS = "(SELECT DISTINCT * FROM raw_ratings)"
_GOLD_SQL = {
    "movie_analytics": MOVIE_ANALYTICS_SQL,
    "tag_ratings_over_years": TAG_RATINGS_OVER_YEARS_SQL,
    "popular_people_by_decade": POPULAR_PEOPLE_BY_DECADE_SQL,
}


def _sizes_sql(name: str, rated: str, query: str) -> str:
    """Reference SQL for one table: its rows over all ratings, and over those of users who stay."""
    remaining = query.replace(_ALL_RATINGS, "(SELECT DISTINCT * FROM raw_ratings WHERE user_id % 50 <> 0)")
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({query}) b) AS rows_before, "
        f"count(*) AS row_count, avg({rated}) AS mean_rating FROM ({remaining}) a"
    )


# Reference SQL (DuckDB): every table defined anew over the remaining ratings.
ERASE_USERS_SQL = "\nUNION ALL\n".join(
    [
        _sizes_sql("ratings", "rating", f"SELECT * FROM {_ALL_RATINGS} r"),
        *(_sizes_sql(name, "avg_rating", query) for name, query in _GOLD_SQL.items()),
    ]
)


def erase_ratings(store: TableStore, erased: Column) -> None:
    """Erase the stored ratings for which ``erased`` holds, and compute the gold tables without them.

    Replaced tables keep their old files for running queries, so these are cleared last.
    Erasing again, or after a run that broke off, gives the same tables.
    """
    ratings = store.read(T.SILVER_RATINGS)
    store.overwrite(ratings.filter(~F.coalesce(erased, F.lit(False))), T.SILVER_RATINGS)
    medallion.compute_gold(store)
    common.run_together([lambda spec=spec: store.clear_replaced(spec) for spec in CHANGED])


def erase_users(
    spark: SparkSession, folder: str, erased: str = "user_id % 50 = 0", store_root: str | None = None
) -> DataFrame:
    """Load and refresh all tables, then erase the users that the condition ``erased`` names.

    Returns the rows of each table that depends on ratings before and after, and its mean rating.
    """
    store = common.store_for(spark, "erasure", store_root)
    medallion.load_silver(spark, folder, store, "overwrite")
    medallion.compute_gold(store)
    before = {spec: store.read(spec).count() for spec in CHANGED}
    erase_ratings(store, F.expr(erased))
    told = [
        store.read(spec)
        .agg(F.count(F.lit(1)).alias("row_count"), F.avg(F.col("rating" if spec in T.SILVER_TABLES else "avg_rating")).alias("mean"))
        .select(F.lit(spec.name).alias("table_name"), F.lit(n).cast("long").alias("rows_before"), "row_count",
                F.col("mean").alias("mean_rating"))
        for spec, n in before.items()
    ]
    return reduce(DataFrame.unionByName, told)
