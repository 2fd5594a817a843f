"""Approximate distinct counts, quantiles and heavy hitters.

Distinct raters use HyperLogLog sketches: a sketch per movie is built with
partial aggregation, so the movie holding a tenth of all ratings costs one small
sketch per partition instead of one huge group.  Per-tag audiences union the
movies' sketches along the tag links, never pairing links with rating rows.
Rating quantiles are computed exactly from per-decade histograms of rating
values, which is within any rank tolerance and as cheap as a grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import decade

# log2 of the number of HLL registers: relative standard error about 1.04 / sqrt(2**k).
# Small sets are held as exact coupon lists, so a movie with few raters is counted
# almost exactly; large ones stay within a fraction of a percent.
SKETCH_LG_K = 16
# Sketches that are copied along every tag link are a quarter of the size, with twice the error.
LINKED_SKETCH_LG_K = 14
# A heavy hitter holds at least one rating row in this many.
HEAVY_ONE_IN = 100


def approx_distinct_raters(raw_ratings: DataFrame) -> DataFrame:
    """Per movie: all rating rows (copies included) and an estimate of its distinct raters."""
    return raw_ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_LG_K)), F.lit(1)).alias("approx_users"),
    )


def approx_distinct_users_per_tag(tag_count: DataFrame, tags: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Per tag text: exact rated movies and an estimate of the distinct users who rated them."""
    sketches = raw_ratings.groupBy("item_id").agg(F.hll_sketch_agg("user_id", LINKED_SKETCH_LG_K).alias("sketch"))
    links = tag_count.select("item_id", "tag_id").distinct().join(tags.select("tag_id", "tag"), "tag_id")
    per_movie = links.select("tag", "item_id").distinct().join(sketches, "item_id")
    return per_movie.groupBy("tag").agg(
        F.count(F.lit(1)).alias("movies"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("approx_users"),
    )


def rating_quantiles(metadata: DataFrame, ratings: DataFrame, percents=(50, 90)) -> DataFrame:
    """Per release decade: non-null ratings and their quantiles, from value histograms.

    Ratings are first counted per (movie, value), joined to the movie's metadata
    rows (a movie with two rows counts twice), and summed per (decade, value); the
    p-th percentile is the smallest value whose cumulative count reaches p% of n,
    compared in integers so no rounding decides a boundary.
    """
    per_value = ratings.filter(F.col("rating").isNotNull()).groupBy("item_id", "rating").agg(
        F.count(F.lit(1)).alias("c")
    )
    decades = metadata.select("item_id", decade("year").alias("decade"))
    hist = decades.join(per_value, "item_id").groupBy("decade", "rating").agg(F.sum("c").alias("c"))
    running = Window.partitionBy("decade").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(
        "decade",
        "rating",
        F.sum("c").over(running).alias("cum"),
        F.sum("c").over(Window.partitionBy("decade")).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") * 100 >= F.col("n") * pct, F.col("rating"))).alias(f"p{pct}") for pct in percents
    ]
    values = cum.groupBy("decade").agg(F.max("n").alias("n"), *picks)
    all_decades = decades.join(ratings.select("item_id").distinct(), "item_id").select("decade").distinct()
    joined = all_decades.alias("d").join(values.alias("v"), F.col("d.decade").eqNullSafe(F.col("v.decade")), "left")
    return joined.select(
        F.col("d.decade").alias("decade"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("num_ratings"),
        *[F.col(f"p{pct}") for pct in percents],
    )


def heavy_hitters(raw_ratings: DataFrame, one_in: int = HEAVY_ONE_IN) -> DataFrame:
    """Movies holding at least one rating row in ``one_in``, with their rows and share.

    Rows are counted exactly per movie (partial aggregation keeps a hot movie to one
    row per partition).  The total comes from the file footers' row counts, so it
    costs no scan of the data.
    """
    total = raw_ratings.count()
    counts = raw_ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.filter(F.col("approx_rows") * one_in >= F.lit(total)).select(
        "item_id", "approx_rows", (F.col("approx_rows") / F.lit(float(max(total, 1)))).alias("share")
    )
