"""Report jobs over the raw feeds: column derivations, audits, rankings and profiles.

Each job reads the raw feeds it needs, applies the silver cleaning in the same plan
where the report is defined over cleaned rows, and returns the report.  Reference
SQL (DuckDB, over the raw feeds registered under their names) sits beside each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import analytics, raters, reports, review_words
from cinelake.plans import common
from cinelake.plans.gold import (
    MOVIE_ANALYTICS_SQL,
    POPULAR_PEOPLE_BY_DECADE_SQL,
    SILVER_CTES,
    TAG_RATINGS_OVER_YEARS_SQL,
    movie_analytics_frame,
    popular_people_by_decade_frame,
    tag_ratings_over_years_frame,
)
from cinelake.sources.feeds import CATALOGUE_FEEDS

_DISTINCT_RATINGS = "(SELECT DISTINCT * FROM raw_ratings)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


# --- column derivations ---------------------------------------------------

EXTRACT_YEAR_SQL = """
SELECT item_id, title, CASE WHEN y = '' THEN '1600' ELSE y END AS year
FROM (SELECT item_id, title, regexp_extract(title, '[(]([0-9]{4})[)]', 1) AS y FROM raw_metadata) m
"""


def extract_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw metadata row with the release year read from its title."""
    return reports.year_of_titles(common.raw(spark, folder, "raw_metadata"))


SPLIT_NAMES_SQL = """
SELECT item_id, split(directedBy, ', ') AS directors, split(starring, ', ') AS actors,
       CAST(len(split(directedBy, ', ')) AS INTEGER) AS n_directors,
       CAST(len(split(starring, ', ')) AS INTEGER) AS n_actors
FROM raw_metadata
"""


def split_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw metadata row with its director and cast strings split into lists."""
    return reports.names_of_credits(common.raw(spark, folder, "raw_metadata"))


BUCKET_START_SQL = """
SELECT CAST(floor(item_id / 1000) AS BIGINT) * 1000 AS item_id_range, count(*) AS reviews, count(txt) AS texts
FROM (SELECT DISTINCT * FROM raw_reviews) v GROUP BY 1
"""


def bucket_start(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviews and texts per id range of width 1000."""
    return reports.reviews_per_range(common.silver_reviews_frame(spark, folder))


BUCKET_INDEX_SQL = """
WITH r AS (SELECT CAST(floor(item_id / 2400) AS BIGINT) AS i, count(*) AS n
           FROM (SELECT DISTINCT * FROM raw_ratings) x GROUP BY 1),
     t AS (SELECT CAST(floor(item_id / 2400) AS BIGINT) AS i, count(*) AS n
           FROM (SELECT DISTINCT * FROM raw_tag_count) y GROUP BY 1)
SELECT coalesce(r.i, t.i) AS item_id_interval, coalesce(r.n, 0) AS ratings, coalesce(t.n, 0) AS links
FROM r FULL JOIN t ON r.i = t.i
"""


def bucket_index(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ratings and tag links per id interval of width 2400."""
    return reports.rows_per_interval(
        common.silver_ratings_frame(spark, folder), common.silver_tag_count_frame(spark, folder)
    )


DECADE_OF_YEAR_SQL = _with(SILVER_CTES) + """
SELECT CAST(year AS BIGINT) - CAST(year AS BIGINT) % 10 AS decade, count(*) AS "rows", count(DISTINCT item_id) AS items
FROM s_metadata GROUP BY 1
"""


def decade_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata rows and distinct movies per release decade."""
    return reports.movies_per_decade(common.silver_metadata_frame(spark, folder))


POLARITY_FLAGS_SQL = f"""
SELECT rating, count(*) AS "rows", count(*) FILTER (WHERE rating > 3) AS pos_rows,
       count(*) FILTER (WHERE rating <= 3) AS neg_rows
FROM {_DISTINCT_RATINGS} r GROUP BY rating
"""


def polarity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative flags counted per distinct rating value."""
    return reports.polarity_counts(common.silver_ratings_frame(spark, folder))


# --- rating summaries -----------------------------------------------------

MIN_SUPPORT_ITEMS_SQL = f"""
SELECT item_id, count(rating) AS total_ratings FROM {_DISTINCT_RATINGS} r
GROUP BY item_id HAVING count(rating) >= 5
"""


def min_support_items(spark: SparkSession, folder: str) -> DataFrame:
    """Movies with at least five non-null ratings."""
    return analytics.min_support(common.silver_ratings_frame(spark, folder))


ITEM_RATING_SUMMARY_SQL = f"""
SELECT item_id, count(*) AS rating_rows, count(rating) AS n, coalesce(sum(rating), 0) AS rating_sum,
       count(*) FILTER (WHERE rating > 3) AS pos, count(*) FILTER (WHERE rating <= 3) AS neg,
       avg(rating) AS avg_rating, count(DISTINCT user_id) AS distinct_users
FROM {_DISTINCT_RATINGS} r GROUP BY item_id
"""


def item_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated movie: the sums and counts every rating analysis is built from."""
    return analytics.item_rating_summary(common.silver_ratings_frame(spark, folder)).select(
        "item_id", "rating_rows", "n", "rating_sum", "pos", "neg", "avg_rating", "distinct_users"
    )


DISCREPANCY_ALL_ITEMS_SQL = f"""
SELECT item_id, p - q AS discrepancy, n AS total_ratings, CASE WHEN n = 0 THEN NULL ELSE (p - q) / n END AS avg_discrepancy
FROM (SELECT item_id, count(*) FILTER (WHERE rating > 3) AS p, count(*) FILTER (WHERE rating <= 3) AS q,
             count(rating) AS n FROM {_DISTINCT_RATINGS} r GROUP BY item_id) s
"""


def discrepancy_all_items(spark: SparkSession, folder: str) -> DataFrame:
    """Net positive-minus-negative share for every rated movie."""
    return analytics.discrepancy(common.silver_ratings_frame(spark, folder))


REVIEW_COUNTS_SQL = """
SELECT m.item_id, coalesce(v.n, 0) AS num_reviews
FROM (SELECT DISTINCT item_id FROM raw_metadata) m
LEFT JOIN (SELECT item_id, count(txt) AS n FROM (SELECT DISTINCT * FROM raw_reviews) x GROUP BY item_id) v
  ON v.item_id = m.item_id
"""


def review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Review count for every catalogue movie, zero when unreviewed."""
    return reports.catalogue_review_counts(
        common.raw(spark, folder, "raw_metadata"), common.silver_reviews_frame(spark, folder)
    )


RATED_CATALOGUE_SQL = _with(SILVER_CTES) + f"""
, c AS (SELECT item_id, count(*) AS rating_rows, count(rating) AS num_ratings FROM {_DISTINCT_RATINGS} r GROUP BY item_id)
SELECT m.item_id, m.title, m.year, c.rating_rows, c.num_ratings FROM s_metadata m JOIN c ON c.item_id = m.item_id
"""


def rated_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows of rated movies with their rating counts."""
    return analytics.rated_catalogue(
        common.silver_metadata_frame(spark, folder), common.silver_ratings_frame(spark, folder)
    )


RATINGS_OVER_TIME_SQL = _with(SILVER_CTES) + f"""
SELECT year, count(rating) AS num_ratings, avg(rating) AS avg_rating, count(DISTINCT item_id) AS num_movies
FROM s_metadata JOIN {_DISTINCT_RATINGS} r USING (item_id) GROUP BY year
"""


def ratings_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating and volume per movie release year."""
    return analytics.ratings_over_time(
        common.silver_metadata_frame(spark, folder), common.silver_ratings_frame(spark, folder)
    )


# --- audits ---------------------------------------------------------------

_FIRST_COLUMN = {
    "raw_metadata": "item_id",
    "raw_reviews": "item_id",
    "raw_ratings": "item_id",
    "raw_tag_count": "item_id",
    "raw_tags": "tag_id",
}

DROP_DUPLICATES_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS raw_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) d) AS repeated_rows,
       (SELECT count(DISTINCT {k}) FROM {t}) AS distinct_keys"""
    for t, k in _FIRST_COLUMN.items()
)


def drop_duplicates_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered versus distinct rows for each raw catalogue feed."""
    return reports.duplicate_audit({name: common.raw(spark, folder, name) for name in CATALOGUE_FEEDS})


CONFLICTING_METADATA_SQL = """
SELECT item_id, count(*) AS versions,
       coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT NULL)), CAST([] AS VARCHAR[])) AS titles
FROM (SELECT DISTINCT * FROM raw_metadata) m GROUP BY item_id HAVING count(*) >= 2
"""


def conflicting_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Movies that keep two or more metadata rows after exact de-duplication."""
    return reports.conflicting_metadata(common.raw(spark, folder, "raw_metadata").dropDuplicates())


ORPHAN_REPORT_SQL = """
WITH m AS (SELECT DISTINCT item_id FROM raw_metadata), tg AS (SELECT DISTINCT tag_id FROM raw_tags),
     r AS (SELECT DISTINCT * FROM raw_ratings), v AS (SELECT DISTINCT * FROM raw_reviews),
     c AS (SELECT DISTINCT * FROM raw_tag_count)
SELECT 'ratings.item_id' AS relation, count(*) FILTER (WHERE m.item_id IS NULL) AS orphan_rows,
       count(DISTINCT r.item_id) FILTER (WHERE m.item_id IS NULL) AS orphan_keys, count(*) AS total_rows
FROM r LEFT JOIN m ON r.item_id = m.item_id
UNION ALL
SELECT 'reviews.item_id', count(*) FILTER (WHERE m.item_id IS NULL),
       count(DISTINCT v.item_id) FILTER (WHERE m.item_id IS NULL), count(*)
FROM v LEFT JOIN m ON v.item_id = m.item_id
UNION ALL
SELECT 'tag_count.item_id', count(*) FILTER (WHERE m.item_id IS NULL),
       count(DISTINCT c.item_id) FILTER (WHERE m.item_id IS NULL), count(*)
FROM c LEFT JOIN m ON c.item_id = m.item_id
UNION ALL
SELECT 'tag_count.tag_id', count(*) FILTER (WHERE tg.tag_id IS NULL),
       count(DISTINCT c.tag_id) FILTER (WHERE tg.tag_id IS NULL), count(*)
FROM c LEFT JOIN tg ON c.tag_id = tg.tag_id
"""


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feed whose key has no match in the table it refers to."""
    return reports.orphan_report(
        common.raw(spark, folder, "raw_metadata"),
        common.silver_ratings_frame(spark, folder),
        common.silver_reviews_frame(spark, folder),
        common.silver_tag_count_frame(spark, folder),
        common.raw(spark, folder, "raw_tags"),
    )


UNRATED_ITEMS_SQL = """
SELECT item_id, min(title) AS title FROM raw_metadata m
WHERE NOT EXISTS (SELECT 1 FROM raw_ratings r WHERE r.item_id = m.item_id)
GROUP BY item_id
"""


def unrated_items(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies nobody has rated."""
    return reports.unrated_items(common.raw(spark, folder, "raw_metadata"), common.raw(spark, folder, "raw_ratings"))


# --- tags -----------------------------------------------------------------

TAG_TEXT_COLLISIONS_SQL = r"""
WITH t AS (SELECT DISTINCT tag_id, tag, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS normal_tag
           FROM raw_tags WHERE tag IS NOT NULL)
SELECT normal_tag, list_sort(list(DISTINCT tag_id)) AS tag_ids, list_sort(list(DISTINCT tag)) AS variants
FROM t GROUP BY normal_tag HAVING count(DISTINCT tag_id) >= 2
"""


def tag_text_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Tag texts shared by several tag ids, exactly or up to case and outer spaces."""
    return reports.tag_text_collisions(common.silver_tags_frame(spark, folder))


TAG_MOVIE_COUNTS_SQL = """
SELECT tag, count(DISTINCT item_id) AS movies, count(*) AS links, CAST(sum(num) AS BIGINT) AS applications
FROM (SELECT DISTINCT * FROM raw_tag_count) c JOIN (SELECT DISTINCT * FROM raw_tags) t USING (tag_id)
GROUP BY tag
"""


def tag_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies, links and applications per tag text."""
    return reports.tag_movie_counts(
        common.silver_tag_count_frame(spark, folder), common.silver_tags_frame(spark, folder)
    )


TAG_PROFILES_SQL = """
WITH w AS (SELECT item_id, tag_id, tag, max(num) AS weight
           FROM (SELECT DISTINCT * FROM raw_tag_count) c JOIN (SELECT DISTINCT * FROM raw_tags) t USING (tag_id)
           GROUP BY item_id, tag_id, tag HAVING max(num) IS NOT NULL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY weight DESC, tag_id) AS INTEGER) AS rank,
       tag_id, tag, weight
FROM w QUALIFY rank <= 3
"""


def tag_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The three most applied tags of each movie."""
    # the largest count per link ignores repeated rows, so the raw feeds need no de-duplication
    return reports.tag_profiles(common.raw(spark, folder, "raw_tag_count"), common.raw(spark, folder, "raw_tags"))


TAG_RATING_PAIRS_SQL = f"""
SELECT tag_id, count(*) AS pairs, count(rating) AS rated_pairs, sum(rating) AS rating_sum,
       count(DISTINCT item_id) AS items
FROM (SELECT DISTINCT * FROM raw_tag_count) c JOIN {_DISTINCT_RATINGS} r USING (item_id)
GROUP BY tag_id
"""


def tag_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the tag-link by rating pairing per tag id."""
    return reports.tag_rating_pairs(
        common.silver_tag_count_frame(spark, folder), common.silver_ratings_frame(spark, folder)
    )


POPULAR_GENRES_SQL = f"""
WITH p AS (SELECT DISTINCT item_id, tag_id FROM raw_tag_count),
     t AS (SELECT DISTINCT * FROM raw_tags WHERE tag IS NOT NULL),
     mt AS (SELECT DISTINCT tag, item_id FROM p JOIN t USING (tag_id)),
     n AS (SELECT item_id, count(rating) AS n FROM {_DISTINCT_RATINGS} r GROUP BY item_id),
     g AS (SELECT tag, count(*) AS num_movies, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS num_ratings
           FROM mt LEFT JOIN n USING (item_id) GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, tag) AS INTEGER) AS rank, tag, num_movies, num_ratings
FROM g QUALIFY rank <= 20
"""


def popular_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty tags whose movies received the most ratings."""
    # distinct (movie, tag) pairs ignore repeated link and tag rows; ratings are counted distinct
    return analytics.popular_genres(
        common.raw(spark, folder, "raw_tag_count"),
        common.raw(spark, folder, "raw_tags"),
        common.silver_ratings_frame(spark, folder),
    )


# --- rankings -------------------------------------------------------------

TOP_RATED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, item_id, title NULLS LAST) AS INTEGER) AS rank,
       item_id, title, avg_rating, avg_discrepancy, num_reviews
FROM ({MOVIE_ANALYTICS_SQL}) a QUALIFY rank <= 100
"""


def top_rated(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred best-rated movies of the movie analytics table."""
    return analytics.top_rated(movie_analytics_frame(common.silver_frames(spark, folder)))


MOST_POPULAR_SQL = f"""
WITH r AS (SELECT item_id, count(rating) AS num_ratings, avg(rating) AS avg_rating
           FROM {_DISTINCT_RATINGS} x GROUP BY item_id HAVING count(rating) > 0),
     m AS (SELECT item_id, min(title) AS title FROM raw_metadata GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, item_id) AS INTEGER) AS rank,
       item_id, title, num_ratings, avg_rating
FROM r JOIN m USING (item_id) QUALIFY rank <= 100
"""


def most_popular(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred catalogue movies with the most non-null ratings."""
    return analytics.most_popular(common.raw(spark, folder, "raw_metadata"), common.silver_ratings_frame(spark, folder))


TOP_PEOPLE_PER_DECADE_SQL = f"""
SELECT role, decade,
       CAST(row_number() OVER (PARTITION BY role, decade
                               ORDER BY num_movies DESC, avg_rating DESC NULLS LAST, name) AS INTEGER) AS rank,
       name, num_movies, avg_rating
FROM ({POPULAR_PEOPLE_BY_DECADE_SQL}) p WHERE name <> '' AND decade IS NOT NULL QUALIFY rank <= 10
"""


def top_people_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most prolific rated actors and directors of each decade."""
    people = popular_people_by_decade_frame(common.silver_frames(spark, folder))
    return reports.top_people_per_decade(people)


YEARLY_TAG_TRENDS_SQL = f"""
SELECT tag, year, avg_rating, lag(year) OVER w AS prev_year, avg_rating - lag(avg_rating) OVER w AS change
FROM ({TAG_RATINGS_OVER_YEARS_SQL}) t WHERE year IS NOT NULL AND year <> '1600'
WINDOW w AS (PARTITION BY tag ORDER BY CAST(year AS BIGINT))
"""


def yearly_tag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each tag's mean rating between consecutive release years."""
    return reports.yearly_tag_trends(tag_ratings_over_years_frame(common.silver_frames(spark, folder)))


# --- people ---------------------------------------------------------------

_CREDITS_CTE = """
credits AS (
  SELECT item_id, year, 'Actor' AS role, unnest(starring) AS name,
         CAST(generate_subscripts(starring, 1) - 1 AS INTEGER) AS position FROM s_metadata
  UNION ALL
  SELECT item_id, year, 'Director' AS role, unnest(directedBy) AS name,
         CAST(generate_subscripts(directedBy, 1) - 1 AS INTEGER) AS position FROM s_metadata)
"""

CREDITS_LONG_SQL = _with(SILVER_CTES, _CREDITS_CTE) + "SELECT item_id, year, role, name, position FROM credits"


def credits_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per credited person per movie, actors and directors stacked."""
    return analytics.credits_long(common.silver_metadata_frame(spark, folder))


PERSON_FILMOGRAPHY_SQL = _with(SILVER_CTES, _CREDITS_CTE) + """
SELECT role, name, count(DISTINCT item_id) AS movies,
       min(CASE WHEN year <> '1600' THEN CAST(year AS BIGINT) END) AS first_year,
       max(CASE WHEN year <> '1600' THEN CAST(year AS BIGINT) END) AS last_year
FROM credits GROUP BY role, name
"""


def person_filmography(spark: SparkSession, folder: str) -> DataFrame:
    """Career span and movie count per person and role."""
    return reports.person_filmography(common.silver_metadata_frame(spark, folder))


DIRECTOR_ACTOR_PAIRS_SQL = _with(SILVER_CTES, _CREDITS_CTE) + f"""
, d AS (SELECT DISTINCT item_id, name AS director FROM credits WHERE role = 'Director' AND name <> ''),
  a AS (SELECT DISTINCT item_id, name AS actor FROM credits WHERE role = 'Actor' AND name <> ''),
  r AS (SELECT item_id, sum(rating) AS s, count(rating) AS n FROM {_DISTINCT_RATINGS} x GROUP BY item_id)
SELECT director, actor, count(*) AS movies, sum(r.s) / nullif(sum(r.n), 0) AS avg_rating
FROM d JOIN a USING (item_id) LEFT JOIN r USING (item_id)
GROUP BY director, actor HAVING count(*) >= 2
"""


def director_actor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Director and actor pairs with two or more movies together."""
    return reports.director_actor_pairs(
        common.silver_metadata_frame(spark, folder), common.silver_ratings_frame(spark, folder)
    )


# --- activity -------------------------------------------------------------

USER_ACTIVITY_SQL = f"""
WITH r AS {_DISTINCT_RATINGS},
     per AS (SELECT user_id, item_id, count(*) AS c FROM r GROUP BY 1, 2),
     a AS (SELECT user_id, count(*) AS rating_rows, avg(rating) AS avg_rating, min(rated_at) AS first_at,
                  max(rated_at) AS last_at FROM r GROUP BY 1),
     b AS (SELECT user_id, count(*) AS items, count(*) FILTER (WHERE c >= 2) AS rerated_items FROM per GROUP BY 1)
SELECT user_id, rating_rows, items, avg_rating, first_at, last_at, rerated_items FROM a JOIN b USING (user_id)
"""


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per rater: volume, breadth, mean, active period and re-rated movies."""
    return reports.user_activity(common.silver_ratings_frame(spark, folder))


RATINGS_BY_MONTH_SQL = f"""
SELECT strftime(timezone('UTC', rated_at), '%Y-%m') AS month, count(*) AS rating_rows, count(rating) AS num_ratings,
       avg(rating) AS avg_rating, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM {_DISTINCT_RATINGS} r GROUP BY 1
"""


def ratings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rating volume, mean and active raters per calendar month."""
    return reports.ratings_by_month(common.silver_ratings_frame(spark, folder))


REVIEW_LENGTH_STATS_SQL = r"""
WITH x AS (SELECT item_id, txt, regexp_replace(txt, '^\s+|\s+$', '', 'g') AS t
           FROM (SELECT DISTINCT * FROM raw_reviews WHERE item_id IS NOT NULL) v)
SELECT item_id, count(txt) AS reviews, count(*) FILTER (WHERE length(t) > 0) AS nonempty,
       avg(length(t)) FILTER (WHERE length(t) > 0) AS avg_chars,
       CAST(max(length(t)) FILTER (WHERE length(t) > 0) AS BIGINT) AS max_chars
FROM x GROUP BY item_id
"""


def review_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewed movie: non-empty reviews and their lengths."""
    return reports.review_length_stats(common.silver_reviews_frame(spark, folder))


MOVIE_SCORECARD_SQL = f"""
WITH mt AS (SELECT item_id, min(title) AS title FROM raw_metadata GROUP BY item_id),
     d AS (SELECT item_id, list_sort(list(DISTINCT name)) AS directors
           FROM (SELECT item_id, unnest(split(directedBy, ', ')) AS name FROM raw_metadata) x GROUP BY item_id),
     r AS (SELECT item_id, count(rating) AS n, avg(rating) AS a FROM {_DISTINCT_RATINGS} y GROUP BY item_id),
     v AS (SELECT item_id, count(txt) AS c FROM (SELECT DISTINCT * FROM raw_reviews) z GROUP BY item_id),
     tp AS (SELECT item_id, tag FROM ({TAG_PROFILES_SQL}) p WHERE rank = 1)
SELECT mt.item_id, mt.title,
       CASE WHEN mt.title IS NULL THEN NULL
            WHEN regexp_extract(mt.title, '[(]([0-9]{{4}})[)]', 1) = '' THEN '1600'
            ELSE regexp_extract(mt.title, '[(]([0-9]{{4}})[)]', 1) END AS year,
       coalesce(d.directors, CAST([] AS VARCHAR[])) AS directors, coalesce(r.n, 0) AS num_ratings,
       r.a AS avg_rating, coalesce(v.c, 0) AS num_reviews, tp.tag AS top_tag
FROM mt LEFT JOIN d USING (item_id) LEFT JOIN r USING (item_id) LEFT JOIN v USING (item_id)
     LEFT JOIN tp USING (item_id)
"""


def movie_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per catalogue movie."""
    return reports.movie_scorecard(
        common.raw(spark, folder, "raw_metadata"),
        common.silver_ratings_frame(spark, folder),
        common.silver_reviews_frame(spark, folder),
        common.raw(spark, folder, "raw_tag_count"),
        common.raw(spark, folder, "raw_tags"),
    )


DISTINCTIVE_REVIEW_WORDS_SQL = r"""
WITH texts AS (SELECT DISTINCT item_id, txt FROM raw_reviews WHERE item_id IS NOT NULL AND txt IS NOT NULL),
     words AS (SELECT item_id, lower(unnest(regexp_extract_all(replace(txt, '<br />', ' '), '\p{L}+'))) AS word FROM texts),
     uses AS (SELECT item_id, word, count(*) AS uses FROM words GROUP BY ALL),
     spread AS (SELECT word, count(*) AS movies FROM uses GROUP BY word),
     weighed AS (SELECT item_id, word, uses, movies,
                        uses * ln((SELECT count(DISTINCT item_id) FROM uses) / movies) AS weight
                 FROM uses JOIN spread USING (word))
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(weight, 9) DESC, word) AS INTEGER) AS rank,
       word, uses, movies, weight
FROM weighed WHERE weight > 0
QUALIFY rank <= 10
"""


def distinctive_review_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that most set the reviews of each movie apart from those of other movies."""
    return review_words.distinctive_words(common.raw(spark, folder, "raw_reviews"))


RATER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', timezone('UTC', rated_at)) AS month FROM raw_ratings),
     firsts AS (SELECT user_id, min(month) AS first FROM active GROUP BY user_id),
     groups AS (SELECT first, count(*) AS users FROM firsts GROUP BY first),
     grid AS (SELECT first, users, unnest(range(0, 1 + datediff('month', first, (SELECT max(month) FROM active)))) AS since
              FROM groups),
     counted AS (SELECT first, datediff('month', first, month) AS since, count(*) AS n
                 FROM active JOIN firsts USING (user_id) GROUP BY ALL)
SELECT strftime(first, '%Y-%m') AS first_month, CAST(since AS INTEGER) AS months_since, users,
       coalesce(n, 0) AS active_users, coalesce(n, 0) / users AS share
FROM grid LEFT JOIN counted USING (first, since)
"""


def rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users who gave their first rating in a month, how many still rate in each later month."""
    return raters.retention(common.raw(spark, folder, "raw_ratings"))


RATINGS_WITH_HISTORY_SQL = f"""
SELECT item_id, user_id, rating, rated_at, count(rating) OVER u AS user_ratings_before, avg(rating) OVER u AS user_avg_before,
       count(rating) OVER i AS item_ratings_before, avg(rating) OVER i AS item_avg_before
FROM {_DISTINCT_RATINGS} r
WINDOW u AS (PARTITION BY user_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       i AS (PARTITION BY item_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def ratings_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct rating with the number and mean of earlier ratings by its user and of its movie."""
    return raters.ratings_with_history(common.raw(spark, folder, "raw_ratings"))
