"""Reports over the raw and silver tables: audits, tag and people views, activity.

Most reports first reduce their largest input to one row per key (movie, user,
tag, month) with partial aggregation and only then join or rank, so a key that
holds a large share of the rows is folded before any shuffle.  Rankings use a
row-number window followed by a rank filter, which Spark turns into a partial
per-group limit ahead of the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import decade, extract_year, safe_ratio, split_names, utc_month
from cinelake.operators.analytics import credits_long, first_title, rating_totals

# Leading or trailing white space, removed before texts are compared or measured.
OUTER_SPACE = r"^\s+|\s+$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE, "")


def _ranked(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def year_of_titles(raw_metadata: DataFrame) -> DataFrame:
    """Every raw metadata row with the release year derived from its title."""
    return raw_metadata.select("item_id", "title", extract_year("title").alias("year"))


def names_of_credits(raw_metadata: DataFrame) -> DataFrame:
    """Every raw metadata row with both credit strings split into name lists."""
    directors, actors = split_names("directedBy"), split_names("starring")
    return raw_metadata.select(
        "item_id",
        directors.alias("directors"),
        actors.alias("actors"),
        F.when(directors.isNotNull(), F.size(directors)).cast("int").alias("n_directors"),
        F.when(actors.isNotNull(), F.size(actors)).cast("int").alias("n_actors"),
    )


def reviews_per_range(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and non-null texts per id range of the silver reviews table."""
    return reviews.groupBy("item_id_range").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("txt").alias("texts")
    )


def rows_per_interval(ratings: DataFrame, tag_count: DataFrame) -> DataFrame:
    """Silver ratings and tag links per id interval, 0 where a table has none."""
    r = ratings.groupBy("item_id_interval").agg(F.count(F.lit(1)).alias("ratings"))
    t = tag_count.groupBy("item_id_interval").agg(F.count(F.lit(1)).alias("links"))
    return r.join(t, "item_id_interval", "full").select(
        "item_id_interval",
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
    )


def movies_per_decade(metadata: DataFrame) -> DataFrame:
    """Metadata rows and distinct movies per release decade (null decade is a group)."""
    per_movie = metadata.groupBy(decade("year").alias("decade"), "item_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_movie.groupBy("decade").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("items"))


def polarity_counts(ratings: DataFrame) -> DataFrame:
    """Rows, positives and negatives per rating value (null is a value)."""
    rating = F.col("rating")
    return ratings.groupBy("rating").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rating > 3).alias("pos_rows"),
        F.count_if(rating <= 3).alias("neg_rows"),
    )


def catalogue_review_counts(raw_metadata: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every catalogue id with its number of non-null review texts, 0 when unreviewed."""
    ids = raw_metadata.select("item_id").distinct()
    counts = reviews.groupBy("item_id").agg(F.count("txt").alias("num_reviews"))
    return ids.join(counts, "item_id", "left").select(
        "item_id", F.coalesce("num_reviews", F.lit(0)).cast("bigint").alias("num_reviews")
    )


def duplicate_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: delivered rows, distinct rows, exact copies and distinct first-column keys.

    Per feed: group by every column (null equals null) to count copies of each
    distinct row, then by the first column, then sum; every step aggregates
    partially before its shuffle.
    """
    parts = []
    for name, df in feeds.items():
        first = df.columns[0]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = copies.groupBy(first).agg(
            F.sum("_copies").alias("_raw"), F.count(F.lit(1)).alias("_distinct")
        )
        totals = per_key.agg(
            F.coalesce(F.sum("_raw"), F.lit(0)).cast("bigint").alias("raw_rows"),
            F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(first).alias("distinct_keys"),
        )
        parts.append(
            totals.select(
                F.lit(name).alias("table_name"),
                "raw_rows",
                "distinct_rows",
                (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "distinct_keys",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def conflicting_metadata(metadata_rows: DataFrame) -> DataFrame:
    """Ids with two or more distinct metadata rows, with their distinct non-null titles."""
    return (
        metadata_rows.groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.array_sort(F.collect_set("title")).alias("titles"))
        .filter(F.col("versions") >= 2)
    )


def unrated_items(raw_metadata: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Catalogue ids without any rating row, with their smallest non-null title."""
    rated = raw_ratings.select("item_id").distinct()
    return first_title(raw_metadata).join(rated, "item_id", "left_anti")


def orphan_report(
    metadata: DataFrame, ratings: DataFrame, reviews: DataFrame, tag_count: DataFrame, tags: DataFrame
) -> DataFrame:
    """Rows per feed whose key has no parent row, with their distinct keys and the feed size.

    Each child feed is first reduced to rows per key, so the join with the parent
    keys sees one row per key on both sides however skewed the child is.
    """
    movie_ids = metadata.select("item_id").distinct().withColumn("_parent", F.lit(True))
    tag_ids = tags.select("tag_id").distinct().withColumn("_parent", F.lit(True))

    def orphans(relation: str, child: DataFrame, key: str, parents: DataFrame) -> DataFrame:
        per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        flagged = per_key.join(parents, key, "left")
        orphan = F.col("_parent").isNull()
        return flagged.agg(
            F.lit(relation).alias("relation"),
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, F.col(key))).alias("orphan_keys"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        )

    return reduce(
        DataFrame.unionByName,
        [
            orphans("ratings.item_id", ratings, "item_id", movie_ids),
            orphans("reviews.item_id", reviews, "item_id", movie_ids),
            orphans("tag_count.item_id", tag_count, "item_id", movie_ids),
            orphans("tag_count.tag_id", tag_count, "tag_id", tag_ids),
        ],
    )


def tag_text_collisions(tags: DataFrame) -> DataFrame:
    """Normalised tag texts (trimmed, lower case) shared by two or more tag ids."""
    named = tags.filter(F.col("tag").isNotNull()).select(
        "tag_id", "tag", F.lower(_strip(F.col("tag"))).alias("normal_tag")
    )
    return (
        named.groupBy("normal_tag")
        .agg(
            F.array_sort(F.collect_set("tag_id")).alias("tag_ids"),
            F.array_sort(F.collect_set("tag")).alias("variants"),
        )
        .filter(F.size("tag_ids") >= 2)
    )


def tag_movie_counts(tag_count: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct movies, links and summed applications per tag text, rated or not."""
    joined = tag_count.join(tags.select("tag_id", "tag"), "tag_id")
    per_movie = joined.groupBy("tag", "item_id").agg(
        F.count(F.lit(1)).alias("links"), F.sum("num").alias("applications")
    )
    return per_movie.groupBy("tag").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("links").alias("links"),
        F.sum("applications").alias("applications"),
    )


def tag_profiles(tag_count: DataFrame, tags: DataFrame, k: int = 3) -> DataFrame:
    """Each movie's ``k`` most applied tags: weight is the largest non-null count of a link."""
    weights = (
        tag_count.join(tags.select("tag_id", "tag"), "tag_id")
        .groupBy("item_id", "tag_id", "tag")
        .agg(F.max("num").alias("weight"))
        .filter(F.col("weight").isNotNull())
    )
    return _ranked(weights, ["item_id"], [F.desc("weight"), F.asc("tag_id")], k).select(
        "item_id", "rank", "tag_id", "tag", "weight"
    )


def tag_rating_pairs(tag_count: DataFrame, ratings: DataFrame) -> DataFrame:
    """Size of the link-by-rating pairing per tag id, from per-movie rating totals."""
    totals = rating_totals(ratings).select("item_id", "rating_rows", "n", F.col("rating_sum"))
    # rating_sum of a movie with no non-null rating must add nothing and stay null alone
    totals = totals.withColumn("rating_sum", F.when(F.col("n") > 0, F.col("rating_sum")))
    joined = tag_count.select("item_id", "tag_id").join(totals, "item_id")
    per_movie = joined.groupBy("tag_id", "item_id").agg(
        F.sum("rating_rows").alias("pairs"), F.sum("n").alias("rated"), F.sum("rating_sum").alias("s")
    )
    return per_movie.groupBy("tag_id").agg(
        F.sum("pairs").cast("bigint").alias("pairs"),
        F.sum("rated").cast("bigint").alias("rated_pairs"),
        F.sum("s").alias("rating_sum"),
        F.count(F.lit(1)).alias("items"),
    )


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per rater: rows, movies, mean rating given, first and last time, re-rated movies."""
    per_item = ratings.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("n"),
        F.sum("rating").alias("s"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )
    return per_item.groupBy("user_id").agg(
        F.sum("rows").cast("bigint").alias("rating_rows"),
        F.count(F.lit(1)).alias("items"),
        safe_ratio(F.sum("s"), F.sum("n")).alias("avg_rating"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count_if(F.col("rows") >= 2).alias("rerated_items"),
    )


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    """Rows, non-null ratings, mean, distinct raters and movies per UTC calendar month.

    Ratings are first summed per month and rater, which gives all columns but the number
    of movies.  That is a second two-level aggregation joined on the month, instead of one
    aggregation that would copy every row once per distinct column.
    """
    dated = ratings.withColumn("month", utc_month("rated_at"))
    per_user = dated.groupBy("month", "user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n"), F.sum("rating").alias("s")
    )
    base = per_user.groupBy("month").agg(
        F.sum("n_rows").alias("rating_rows"),
        F.sum("n").alias("num_ratings"),
        safe_ratio(F.sum("s"), F.sum("n")).alias("avg_rating"),
        F.count(F.lit(1)).alias("users"),
    )
    items = dated.select("month", "item_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("items"))
    return base.join(items, "month").select(
        "month", "rating_rows", "num_ratings", "avg_rating", "users", "items"
    )


def review_length_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewed id: texts, non-blank texts, mean and longest trimmed length in code points."""
    trimmed = _strip(F.col("txt"))
    nonempty = F.col("txt").isNotNull() & (F.length(trimmed) > 0)
    length = F.when(nonempty, F.length(trimmed))
    return (
        reviews.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count("txt").alias("reviews"),
            F.count_if(nonempty).alias("nonempty"),
            F.avg(length).alias("avg_chars"),
            F.max(length).cast("bigint").alias("max_chars"),
        )
    )


def person_filmography(metadata: DataFrame) -> DataFrame:
    """Movies and first and last release year per role and name, from all credits."""
    credits = credits_long(metadata)
    y = F.col("year").try_cast("bigint")
    dated = credits.select("role", "name", "item_id", F.when(F.col("year") != "1600", y).alias("y"))
    per_movie = dated.groupBy("role", "name", "item_id").agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    return per_movie.groupBy("role", "name").agg(
        F.count(F.lit(1)).alias("movies"), F.min("lo").alias("first_year"), F.max("hi").alias("last_year")
    )


def director_actor_pairs(metadata: DataFrame, ratings: DataFrame, minimum: int = 2) -> DataFrame:
    """Director and actor pairs credited together on ``minimum`` or more movies.

    Credits are reduced to distinct (movie, name) per role first, so a movie pairs
    each of its directors with each of its actors once; the pairing per movie is
    bounded by the lengths of its two credit lists.
    """
    credits = credits_long(metadata).filter(F.col("name") != "")
    directors = (
        credits.filter(F.col("role") == "Director").select("item_id", F.col("name").alias("director")).distinct()
    )
    actors = credits.filter(F.col("role") == "Actor").select("item_id", F.col("name").alias("actor")).distinct()
    pairs = directors.join(actors, "item_id")
    totals = rating_totals(ratings).select("item_id", "rating_sum", "n")
    rated = pairs.join(totals, "item_id", "left")
    return (
        rated.groupBy("director", "actor")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            safe_ratio(F.sum("rating_sum"), F.sum("n")).alias("avg_rating"),
        )
        .filter(F.col("movies") >= minimum)
    )


def top_people_per_decade(people: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` people with most rated movies per role and decade."""
    named = people.filter((F.col("name") != "") & F.col("decade").isNotNull())
    order = [F.desc("num_movies"), F.desc_nulls_last("avg_rating"), F.asc("name")]
    return _ranked(named, ["role", "decade"], order, k).select(
        "role", "decade", "rank", "name", "num_movies", "avg_rating"
    )


def yearly_tag_trends(tag_years: DataFrame) -> DataFrame:
    """Change of each tag's mean rating from one release year to the next it appears in."""
    dated = tag_years.filter(F.col("year").isNotNull() & (F.col("year") != "1600"))
    w = Window.partitionBy("tag").orderBy(F.col("year").try_cast("bigint"))
    return dated.select(
        "tag",
        "year",
        "avg_rating",
        F.lag("year").over(w).alias("prev_year"),
        (F.col("avg_rating") - F.lag("avg_rating").over(w)).alias("change"),
    )


def movie_scorecard(
    raw_metadata: DataFrame,
    ratings: DataFrame,
    reviews: DataFrame,
    tag_count: DataFrame,
    tags: DataFrame,
) -> DataFrame:
    """One row per catalogue movie: title, year, directors, rating stats, reviews, top tag."""
    titles = first_title(raw_metadata).withColumn(
        "year", F.when(F.col("title").isNotNull(), extract_year("title"))
    )
    directors = (
        raw_metadata.select("item_id", F.explode(split_names("directedBy")).alias("name"))
        .distinct()
        .groupBy("item_id")
        .agg(F.array_sort(F.collect_list("name")).alias("directors"))
    )
    totals = rating_totals(ratings).select("item_id", "n", "rating_sum")
    reviewed = catalogue_review_counts(raw_metadata, reviews)
    top = tag_profiles(tag_count, tags, 1).select("item_id", F.col("tag").alias("top_tag"))
    return (
        titles.join(directors, "item_id", "left")
        .join(totals, "item_id", "left")
        .join(reviewed, "item_id", "left")
        .join(top, "item_id", "left")
        .select(
            "item_id",
            "title",
            "year",
            F.coalesce("directors", F.array().cast("array<string>")).alias("directors"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("num_ratings"),
            safe_ratio("rating_sum", "n").alias("avg_rating"),
            F.coalesce("num_reviews", F.lit(0)).cast("bigint").alias("num_reviews"),
            "top_tag",
        )
    )
