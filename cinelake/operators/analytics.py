"""Rating analyses over the silver tables: the three gold tables and their relatives.

Every analysis starts from one per-movie rating summary (sum, count of non-null
ratings, positives, negatives) instead of joining raw rating rows to tag links or
credits.  The many-to-many joins of the tag and people analyses then pair each link
or credit with one summary row, not with every rating of the movie (eager
aggregation).  A movie that holds a tenth of all ratings is folded into one row by
partial aggregation before any shuffle, so it never lands whole on one task.
Means are recombined from sums and counts, which equals averaging the joined
rating rows: a repeated credit or link contributes its movie's ratings again, and
``num_movies`` counts each movie once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import POSITIVE_ABOVE, decade, safe_ratio

MIN_RATINGS = 5


def rating_totals(ratings: DataFrame, cut: float = POSITIVE_ABOVE) -> DataFrame:
    """Per movie with a rating row: rows, non-null count ``n``, sum, positives and negatives."""
    rating = F.col("rating")
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.count(rating).alias("n"),
        F.coalesce(F.sum(rating), F.lit(0.0)).alias("rating_sum"),
        F.count_if(rating > cut).alias("pos"),
        F.count_if(rating <= cut).alias("neg"),
    )


def item_rating_summary(ratings: DataFrame, cut: float = POSITIVE_ABOVE) -> DataFrame:
    """Per movie: the totals above, the mean rating and the number of distinct raters.

    Distinct raters are counted in two aggregation levels, (movie, user) then movie,
    each with a map-side partial step, instead of one exact distinct per movie.
    """
    rating = F.col("rating")
    per_user = ratings.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(rating).alias("n"),
        F.sum(rating).alias("s"),
        F.count_if(rating > cut).alias("pos"),
        F.count_if(rating <= cut).alias("neg"),
    )
    return per_user.groupBy("item_id").agg(
        F.sum("rows").alias("rating_rows"),
        F.sum("n").alias("n"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("rating_sum"),
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        safe_ratio(F.sum("s"), F.sum("n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("distinct_users"),
    )


def discrepancy(ratings: DataFrame) -> DataFrame:
    """Net positive-minus-negative share for every rated movie, null when nothing is rated."""
    t = rating_totals(ratings)
    return t.select(
        "item_id",
        (F.col("pos") - F.col("neg")).alias("discrepancy"),
        F.col("n").alias("total_ratings"),
        safe_ratio(F.col("pos") - F.col("neg"), F.col("n")).alias("avg_discrepancy"),
    )


def min_support(ratings: DataFrame, minimum: int = MIN_RATINGS) -> DataFrame:
    """Movies with at least ``minimum`` non-null ratings, with that count."""
    return (
        ratings.groupBy("item_id")
        .agg(F.count("rating").alias("total_ratings"))
        .filter(F.col("total_ratings") >= minimum)
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """Per reviewed id: number of non-null texts (empty and blank texts count)."""
    return reviews.groupBy("item_id").agg(F.count("txt").alias("num_reviews"))


def movie_analytics(
    metadata: DataFrame,
    ratings: DataFrame,
    reviews: DataFrame,
    minimum: int = MIN_RATINGS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Gold ``movie_analytics``: movies with enough ratings, their net share, mean and reviews.

    Rating totals and review counts are reduced to one row per movie before the
    two joins, so the joins only see movie-level rows.  Each metadata row of a
    kept movie gives one output row.  ``totals`` may pass in ``rating_totals(ratings)``
    when several analyses share it.
    """
    scored = (
        (rating_totals(ratings) if totals is None else totals)
        .filter(F.col("n") >= minimum)
        .select(
            "item_id",
            ((F.col("pos") - F.col("neg")) / F.col("n")).alias("avg_discrepancy"),
            (F.col("rating_sum") / F.col("n")).alias("avg_rating"),
        )
    )
    titled = scored.join(metadata.select("item_id", "title"), "item_id")
    return titled.join(review_counts(reviews), "item_id", "left").select(
        "item_id",
        "title",
        "avg_discrepancy",
        "avg_rating",
        F.coalesce(F.col("num_reviews"), F.lit(0)).cast("bigint").alias("num_reviews"),
    )


def _recombine(joined: DataFrame, keys: list[str]) -> DataFrame:
    """Mean rating and distinct-movie count per group, from per-movie sums and counts."""
    per_movie = joined.groupBy(*keys, "item_id").agg(
        F.sum("rating_sum").alias("s"), F.sum("n").alias("n")
    )
    return per_movie.groupBy(*keys).agg(
        safe_ratio(F.sum("s"), F.sum("n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("num_movies"),
    )


def tag_ratings_over_years(
    metadata: DataFrame,
    ratings: DataFrame,
    tag_count: DataFrame,
    tags: DataFrame,
    minimum: int = MIN_RATINGS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Gold ``tag_ratings_over_years``: mean rating and movie count per tag text and year."""
    totals = (rating_totals(ratings) if totals is None else totals).select("item_id", "rating_sum", "n")
    links = tag_count.select("item_id", "tag_id").join(tags.select("tag_id", "tag"), "tag_id")
    joined = links.join(metadata.select("item_id", "year"), "item_id").join(totals, "item_id")
    return (
        _recombine(joined, ["tag", "year"])
        .filter(F.col("num_movies") >= minimum)
        .select("tag", "year", "avg_rating", "num_movies")
    )


def _credit_list(column: str, role: str) -> Column:
    return F.transform(
        F.coalesce(F.col(column), F.array().cast("array<string>")),
        lambda name, i: F.struct(F.lit(role).alias("role"), name.alias("name"), i.alias("position")),
    )


def credits_long(metadata: DataFrame) -> DataFrame:
    """One row per credited name per metadata row, actors then directors, with list position.

    Both lists are unpacked from a single scan of the metadata; null lists give no
    rows, ``''`` elements and repeated names give rows of their own.
    """
    both = F.concat(_credit_list("starring", "Actor"), _credit_list("directedBy", "Director"))
    return metadata.select("item_id", "year", F.inline(both)).select(
        "item_id", "year", "role", "name", F.col("position").cast("int").alias("position")
    )


def popular_people_by_decade(
    metadata: DataFrame, ratings: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Gold ``popular_people_by_decade``: rated movies and mean rating per role, name, decade."""
    totals = (rating_totals(ratings) if totals is None else totals).select("item_id", "rating_sum", "n")
    credited = credits_long(metadata).select("item_id", "role", "name", decade("year").alias("decade"))
    joined = credited.join(totals, "item_id")
    return _recombine(joined, ["role", "name", "decade"]).select(
        "role", "name", "decade", "num_movies", "avg_rating"
    )


def rated_catalogue(metadata: DataFrame, ratings: DataFrame) -> DataFrame:
    """Metadata rows of rated movies with their rating-row and non-null rating counts."""
    counts = ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("rating_rows"), F.count("rating").alias("num_ratings")
    )
    return metadata.select("item_id", "title", "year").join(counts, "item_id").select(
        "item_id", "title", "year", "rating_rows", "num_ratings"
    )


def ratings_over_time(metadata: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating, non-null rating count and movie count per release year."""
    totals = rating_totals(ratings).select("item_id", "rating_sum", "n")
    joined = metadata.select("item_id", "year").join(totals, "item_id")
    per_movie = joined.groupBy("year", "item_id").agg(F.sum("rating_sum").alias("s"), F.sum("n").alias("n"))
    return per_movie.groupBy("year").agg(
        F.sum("n").alias("num_ratings"),
        safe_ratio(F.sum("s"), F.sum("n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("num_movies"),
    )


def first_title(metadata: DataFrame) -> DataFrame:
    """One row per catalogue id with its smallest non-null title (by code point)."""
    return metadata.groupBy("item_id").agg(F.min("title").alias("title"))


def top_rated(analytics: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best rows of ``movie_analytics`` by mean rating; ties by id, then title."""
    order = [F.desc("avg_rating"), F.asc("item_id"), F.asc_nulls_last("title")]
    ranked = analytics.orderBy(*order).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "item_id",
        "title",
        "avg_rating",
        "avg_discrepancy",
        "num_reviews",
    )


def most_popular(metadata: DataFrame, ratings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` catalogue movies with the most non-null ratings; ties by id."""
    totals = rating_totals(ratings).filter(F.col("n") > 0)
    catalogue = first_title(metadata)
    joined = totals.join(catalogue, "item_id").select(
        "item_id",
        "title",
        F.col("n").alias("num_ratings"),
        (F.col("rating_sum") / F.col("n")).alias("avg_rating"),
    )
    order = [F.desc("num_ratings"), F.asc("item_id")]
    return joined.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "item_id",
        "title",
        "num_ratings",
        "avg_rating",
    )


def popular_genres(tag_count: DataFrame, tags: DataFrame, ratings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tag texts whose movies received the most non-null ratings in total.

    A movie linked to one text through several ids or links counts once for it.
    """
    pairs = tag_count.select("item_id", "tag_id").distinct()
    texts = tags.filter(F.col("tag").isNotNull()).select("tag_id", "tag")
    movies = pairs.join(texts, "tag_id").select("tag", "item_id").distinct()
    counted = movies.join(rating_totals(ratings).select("item_id", "n"), "item_id", "left")
    per_tag = counted.groupBy("tag").agg(
        F.count(F.lit(1)).alias("num_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_ratings"),
    )
    order = [F.desc("num_ratings"), F.asc("tag")]
    return per_tag.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "tag",
        "num_movies",
        "num_ratings",
    )
