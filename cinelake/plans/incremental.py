"""Incremental refresh: fold a new batch of raw feeds into silver and gold.

The batch is cleaned like a full load.  Rows already stored are dropped (exact
whole-row match, read only from the partitions the batch touches), and the rest
are loaded to silver.  Gold is then recomputed only where the batch can change
it:

* movie analytics: the movies the batch names;
* tag ratings: the (tag, year) groups that contain such a movie;
* people by decade: the (role, name, decade) groups that credit such a movie.

Reads of the partitioned silver tables are pruned to the id partitions that hold
the movies being recomputed.

A group is recomputed from all its movies, so its new row is exact.  Rows of
untouched movies and groups are kept as stored.  Silver only ever grows, so any
gold row that can change belongs to a touched movie or group, and the result
equals a full refresh over everything loaded so far.

What a batch touches is taken from the batch itself, not from the rows that were new
in it.  So a run that broke off after its appends to silver is repaired by running the
same batch again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import bucket_index, bucket_start, decade
from cinelake.operators import analytics, cleaning
from cinelake.sources import tables as T
from cinelake.sources.tables import TableStore, null_safe_join

# Partition columns derived from item_id, by which silver tables are pruned to touched movies.
PRUNABLE = (("item_id_interval", bucket_index), ("item_id_range", bucket_start))

CLEANERS = {
    "raw_metadata": (T.SILVER_METADATA, cleaning.clean_metadata),
    "raw_reviews": (T.SILVER_REVIEWS, cleaning.clean_reviews),
    "raw_ratings": (T.SILVER_RATINGS, cleaning.clean_ratings),
    "raw_tag_count": (T.SILVER_TAG_COUNT, cleaning.clean_tag_count),
    "raw_tags": (T.SILVER_TAGS, cleaning.clean_tags),
}


def _keep_outside(table: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return null_safe_join(table, groups, keys, "left_anti")


def _only_inside(table: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return null_safe_join(table, groups, keys, "left_semi")


def refresh_after_batch(spark: SparkSession, store: TableStore, batch: dict[str, DataFrame]) -> DataFrame:
    """Append a batch of raw feeds to silver and refresh the gold rows it can change.

    ``batch`` maps raw feed names to frames; feeds absent from it are unchanged.
    Returns, per gold table, the rows it holds afterwards, how many were recomputed
    and how many were kept untouched.
    """
    loaded: dict[str, DataFrame] = {}
    for feed, (spec, clean) in CLEANERS.items():
        if feed not in batch:
            continue
        rows = clean(batch[feed]).checkpoint(eager=True)
        store.append(store.not_stored(rows, spec).checkpoint(eager=True), spec)
        loaded[spec.name] = rows
    silver = {spec.name: store.read(spec) for spec in T.SILVER_TABLES}
    metadata, ratings, reviews = silver["metadata"], silver["ratings"], silver["reviews"]
    tag_count, tags = silver["tag_count"], silver["tags"]

    named = [loaded[n].select("item_id") for n in ("metadata", "ratings", "reviews", "tag_count") if n in loaded]
    if "tags" in loaded:
        named.append(tag_count.join(loaded["tags"].select("tag_id"), "tag_id", "left_semi").select("item_id"))
    if not named:
        named = [spark.createDataFrame([], "item_id bigint")]
    touched = reduce(DataFrame.unionByName, named).filter(F.col("item_id").isNotNull()).distinct()
    touched = touched.checkpoint(eager=True)

    def only(df: DataFrame, items: DataFrame) -> DataFrame:
        """Rows of ``items``; partitioned tables are first pruned to the partitions holding them."""
        for column, bucket in PRUNABLE:
            if column in df.columns:
                df = df.join(items.select(bucket("item_id").alias(column)).distinct(), column, "left_semi")
        return df.join(items, "item_id", "left_semi")

    report = []

    # movie analytics: rows of touched movies are recomputed
    old = store.read(T.GOLD_MOVIE_ANALYTICS)
    redone = analytics.movie_analytics(only(metadata, touched), only(ratings, touched), only(reviews, touched))
    report.append(_replace(store, T.GOLD_MOVIE_ANALYTICS, old.join(touched, "item_id", "left_anti"), redone))

    # tag ratings: groups holding a touched movie are recomputed from all their movies
    linked = tag_count.select("item_id", "tag_id").join(tags.select("tag_id", "tag"), "tag_id")
    placed = linked.join(metadata.select("item_id", "year"), "item_id")
    groups = only(placed, touched).select("tag", "year").distinct().checkpoint(eager=True)
    members = _only_inside(placed, groups, ["tag", "year"]).select("item_id").distinct()
    redone = analytics.tag_ratings_over_years(
        only(metadata, members), only(ratings, members), only(tag_count, members), tags
    )
    redone = _only_inside(redone, groups, ["tag", "year"])
    old = store.read(T.GOLD_TAG_RATINGS)
    report.append(_replace(store, T.GOLD_TAG_RATINGS, _keep_outside(old, groups, ["tag", "year"]), redone))

    # people by decade: groups crediting a touched movie are recomputed from all their movies
    keys = ["role", "name", "decade"]
    credits = analytics.credits_long(metadata).select(
        "item_id", "role", "name", decade("year").alias("decade")
    )
    groups = only(credits, touched).select(*keys).distinct().checkpoint(eager=True)
    members = _only_inside(credits, groups, keys).select("item_id").distinct()
    redone = analytics.popular_people_by_decade(only(metadata, members), only(ratings, members))
    redone = _only_inside(redone, groups, keys)
    old = store.read(T.GOLD_PEOPLE_BY_DECADE)
    report.append(_replace(store, T.GOLD_PEOPLE_BY_DECADE, _keep_outside(old, groups, keys), redone))
    return reduce(DataFrame.unionByName, report)


def _replace(store: TableStore, spec: T.TableSpec, kept: DataFrame, redone: DataFrame) -> DataFrame:
    """Write kept plus recomputed rows as the new table; report the three sizes."""
    columns = spec.struct().fieldNames()
    tagged = kept.select(*columns, F.lit(False).alias("_redone")).unionByName(
        redone.select(*columns, F.lit(True).alias("_redone"))
    ).checkpoint(eager=True)
    store.overwrite(tagged.drop("_redone"), spec)
    return tagged.agg(
        F.lit(spec.name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_redone")).alias("recomputed_rows"),
        F.count_if(~F.col("_redone")).alias("kept_rows"),
    )
