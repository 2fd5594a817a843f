"""Extraction jobs over the queue deliveries and the page fetch log.

``extract_movies`` fetches pages from an API and lands their records.  The other jobs
start from the two logs that fetching leaves behind: ``range_inbox`` (deliveries of
page-range messages) and ``api_pages`` (one row per fetch attempt with its status and body).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import extraction as X
from cinelake.functions.columns import landing_key
from cinelake.operators import fetching
from cinelake.plans import common
from cinelake.session import new_run_folder
from cinelake.sources.landing import read_landing, write_landing

# Reference SQL (DuckDB) pieces over api_pages and range_inbox.
PAGE_CTES = """
p AS (SELECT DISTINCT * FROM api_pages),
att AS (SELECT page_number, count(DISTINCT attempt) AS attempts,
               max({'a': attempt, 's': status}).s AS last_status
        FROM p GROUP BY page_number),
resp AS (SELECT page_number, body FROM p WHERE status = 200
         QUALIFY row_number() OVER (PARTITION BY page_number ORDER BY attempt, body NULLS FIRST) = 1),
graded AS (SELECT page_number, body,
                  CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS usable
           FROM resp),
outcome AS (
  SELECT a.page_number, a.attempts, a.last_status, coalesce(g.usable, false) AS usable,
         CASE WHEN g.usable THEN CAST(coalesce(json_array_length(g.body, '$.results'), 0) AS BIGINT) END AS result_count,
         g.page_number IS NOT NULL AS has_success,
         CASE WHEN g.usable THEN list_contains(json_keys(g.body), 'results') ELSE false END AS has_results
  FROM att a LEFT JOIN graded g ON g.page_number = a.page_number),
elems AS (
  SELECT page_number, i, json_extract(body, '$.results[' || i || ']') AS x
  FROM (SELECT page_number, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS i
        FROM graded WHERE usable) e),
records AS (
  SELECT page_number, CAST(i AS INTEGER) AS position,
         CASE WHEN json_type(x, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(x, '$.id') AS BIGINT) END AS movie_id,
         json_extract_string(x, '$.title') AS title,
         json_extract_string(x, '$.release_date') AS release_date,
         json_extract_string(x, '$.overview') AS overview,
         CASE WHEN json_type(x, '$.vote_count') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(x, '$.vote_count') AS BIGINT) END AS vote_count,
         CASE WHEN json_type(x, '$.vote_average') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(x, '$.vote_average') AS DOUBLE) END AS vote_average,
         CASE WHEN json_type(x, '$.popularity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(x, '$.popularity') AS DOUBLE) END AS popularity
  FROM elems)
"""

MESSAGE_CTES = """
m AS (SELECT delivery_id, delivered_at, unnest(records) AS r FROM range_inbox),
mb AS (SELECT delivery_id, delivered_at, r.message_id AS message_id, r.receive_count AS receive_count, r.body AS body,
              CASE WHEN coalesce(json_valid(r.body), false)
                   THEN json_type(r.body) = 'OBJECT'
                        AND coalesce(json_type(r.body, '$.start_page') IN ('BIGINT', 'UBIGINT'), false)
                        AND coalesce(json_type(r.body, '$.end_page') IN ('BIGINT', 'UBIGINT'), false)
                   ELSE false END AS whole
       FROM m),
decoded AS (
  SELECT delivery_id, delivered_at, message_id, receive_count,
         CASE WHEN whole THEN CAST(json_extract(body, '$.start_page') AS BIGINT) END AS start_page,
         CASE WHEN whole THEN CAST(json_extract(body, '$.end_page') AS BIGINT) END AS end_page,
         whole AND CAST(json_extract(body, '$.start_page') AS BIGINT) <= CAST(json_extract(body, '$.end_page') AS BIGINT)
           AS valid
  FROM mb),
ranges AS (SELECT DISTINCT start_page, end_page FROM decoded WHERE valid)
"""

PAGE_FETCH_OUTCOME_SQL = (
    "WITH "
    + PAGE_CTES
    + "SELECT page_number, attempts, last_status, usable, result_count FROM outcome"
)

UNNEST_RESULTS_SQL = (
    "WITH "
    + PAGE_CTES
    + "SELECT page_number, position, movie_id, title, release_date, overview, vote_count, vote_average, popularity"
    + " FROM records"
)

API_MOVIE_CATALOGUE_SQL = (
    "WITH "
    + PAGE_CTES
    + """,
firsts AS (SELECT * FROM records WHERE movie_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY page_number, position) = 1),
counts AS (SELECT movie_id, count(*) AS appearances, min(page_number) AS first_page
           FROM records WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT c.movie_id, c.appearances, c.first_page, f.title, f.release_date, f.vote_count, f.vote_average, f.popularity
FROM counts c JOIN firsts f ON f.movie_id = c.movie_id
"""
)

QUARANTINE_BAD_PAGES_SQL = (
    "WITH "
    + PAGE_CTES
    + """
SELECT page_number,
       CASE WHEN NOT has_success THEN 'no_success' WHEN NOT usable THEN 'bad_body' ELSE 'no_results' END AS reason,
       last_status, attempts
FROM outcome WHERE NOT has_success OR NOT usable OR NOT has_results
"""
)

PAGE_RANGES_SQL = """
SELECT i AS range_index, i * 100 + 1 AS start_page, least(i * 100 + 100, p) AS end_page
FROM (SELECT p, unnest(range(0, CAST(ceil(p / 100.0) AS BIGINT))) AS i
      FROM (SELECT max(page_number) AS p FROM api_pages) m WHERE p >= 1) r
"""

DECODE_RANGE_MESSAGES_SQL = (
    "WITH "
    + MESSAGE_CTES
    + "SELECT delivery_id, delivered_at, message_id, receive_count, start_page, end_page, valid FROM decoded"
)

RANGE_INGEST_STATUS_SQL = (
    "WITH "
    + PAGE_CTES
    + ","
    + MESSAGE_CTES
    + """
SELECT start_page, end_page, end_page - start_page + 1 AS pages,
       end_page - start_page + 1 - count(o.page_number) AS failed_pages,
       CAST(CASE WHEN end_page - start_page + 1 - count(o.page_number) = 0 THEN 200 ELSE 500 END AS BIGINT) AS status,
       CAST(coalesce(sum(o.result_count), 0) AS BIGINT) AS records
FROM ranges LEFT JOIN outcome o ON o.usable AND o.page_number BETWEEN start_page AND end_page
GROUP BY start_page, end_page
"""
)

LAND_JSON_SQL = (
    "WITH "
    + PAGE_CTES
    + ","
    + MESSAGE_CTES
    + """,
run AS (SELECT CAST(timezone('UTC', max(fetched_at)) AS DATE) AS d FROM api_pages)
SELECT start_page, end_page,
       'tmdb/movies/' || strftime(run.d, '%Y/%m/%d') || '/filmes_' || start_page || '_' || end_page || '.json'
         AS landing_key,
       count(records.page_number) AS "rows"
FROM ranges CROSS JOIN run LEFT JOIN records ON records.page_number BETWEEN start_page AND end_page
GROUP BY start_page, end_page, run.d
"""
)


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return common.raw(spark, folder, "api_pages")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return X.decode_range_messages(common.raw(spark, folder, "range_inbox"))


def page_fetch_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested page: attempts, last status, usable response and result count."""
    return X.page_fetch_outcome(_pages(spark, folder)).select(
        "page_number", "attempts", "last_status", "usable", "result_count"
    )


def unnest_results(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per movie record of each usable page response."""
    return X.unnest_results(_pages(spark, folder))


def api_movie_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct movies of the extract with the page where each first appeared."""
    return X.api_movie_catalogue(X.unnest_results(_pages(spark, folder)))


def page_ranges(spark: SparkSession, folder: str, width: int = X.DEFAULT_RANGE_WIDTH) -> DataFrame:
    """The extraction's work items: consecutive page ranges of a fixed width."""
    return X.page_ranges(_pages(spark, folder), width)


def decode_range_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivered page-range message with its decoded range."""
    return _messages(spark, folder)


def range_ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested range: 200 when every page has a usable response, else 500."""
    outcomes = X.page_fetch_outcome(_pages(spark, folder))
    return X.range_ingest_status(_messages(spark, folder), outcomes)


def quarantine_bad_pages(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Set aside the pages that cannot be landed, with the reason, in their own table."""
    root = store_root or new_run_folder(spark, "quarantine")
    bad = X.quarantine_pages(X.page_fetch_outcome(_pages(spark, folder)))
    path = f"{root}/bronze/quarantined_pages"
    bad.write.mode("overwrite").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def refetch_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Page-range messages for the requested pages that were not fetched usably, and for no others."""
    outcomes = X.page_fetch_outcome(_pages(spark, folder))
    return X.refetch_ranges(X.requested_ranges(_messages(spark, folder)), outcomes)


def land_json(
    spark: SparkSession, folder: str, run_date: str | None = None, landing_root: str | None = None
) -> DataFrame:
    """Land the extracted movie records of every requested range under a dated key.

    ``run_date`` defaults to the UTC date of the latest fetch.  Landing a range again
    on the same date replaces that range only.  Returns one row per requested range with
    its key and the record count read back from storage, 0 if it has no records.
    """
    pages = _pages(spark, folder)
    day = run_date or X.run_date_of(pages)
    root = landing_root or new_run_folder(spark, "landing")
    movies = X.extract_movies(_messages(spark, folder), X.unnest_results(pages))
    ranges = X.requested_ranges(_messages(spark, folder))
    write_landing(movies, root, day, ranges)
    return X.landed_ranges(read_landing(spark, root, day), day, ranges)


def extract_movies(
    pages: DataFrame,
    fetch: fetching.Fetch,
    root: str,
    run_date: str,
    max_attempts: int = fetching.MAX_ATTEMPTS,
    wait_seconds: float = fetching.WAIT_SECONDS,
    concurrency: int | None = None,
    secret: str | None = None,
    per_task: int = 1,
) -> DataFrame:
    """The paged extraction end to end: fetch planned pages with retries, land, report.

    ``pages`` (start_page, end_page, page_number, and whatever ``fetch`` needs) are
    fetched with up to ``concurrency`` requests at a time, ``per_task`` of them in each task.  The movie records of every usable
    page are landed under the run date, and every range gets a status: 200 when all its
    pages were fetched, 500 when one failed and has to be fetched again.  The fetched
    pages are written once and everything after reads that copy, so no page is
    requested again by a recomputation.
    """
    spark = pages.sparkSession
    fetched_path = f"{root}/bronze/fetched_pages"
    scan = fetching.fetch_pages(pages, fetch, max_attempts, wait_seconds, concurrency, secret, per_task)
    scan.write.mode("overwrite").parquet(fetched_path)
    fetched = spark.read.schema(fetching.FETCHED_SCHEMA).parquet(fetched_path)
    per_range = fetched.groupBy("start_page", "end_page").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("error").isNotNull()).alias("failed_pages")
    )
    ranges = per_range.select("start_page", "end_page")
    records = X.unnest_bodies(fetched.filter(F.col("error").isNull()).select("page_number", "body"))
    movies = X.pages_in_ranges(ranges, records).select(
        "start_page", "end_page", *[F.col(src).alias(name) for name, src in X.LANDED_FIELDS]
    )
    landing = f"{root}/landing"
    write_landing(movies, landing, run_date, ranges)
    landed = read_landing(spark, landing, run_date).groupBy("start_page", "end_page").agg(
        F.count(F.lit(1)).alias("landed_rows")
    )
    return per_range.join(landed, ["start_page", "end_page"], "left").select(
        "start_page",
        "end_page",
        "pages",
        "failed_pages",
        F.when(F.col("failed_pages") == 0, F.lit(200)).otherwise(F.lit(500)).cast("bigint").alias("status"),
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        landing_key(F.lit(run_date).cast("date"), "start_page", "end_page").alias("landing_key"),
    )


# Session setting with the address of a page of the movie API, such as
# https://api.example/movies?page={page}&key={secret}, and the variable that holds the key.
API_URL_CONF = "cinelake.apiUrl"
API_KEY_VARIABLE = "MOVIE_API_KEY"
REQUESTS_AT_ONCE, REQUESTS_PER_TASK = 64, 8


def live_movie_extraction(
    spark: SparkSession,
    folder: str,
    fetch: fetching.Fetch | None = None,
    run_date: str | None = None,
    store_root: str | None = None,
    wait_seconds: float = fetching.WAIT_SECONDS,
) -> DataFrame:
    """Fetch the page ranges that the inbox asks for from the movie API and land their records.

    ``fetch`` defaults to requests to the address in the session setting ``cinelake.apiUrl``,
    and ``run_date`` to today in UTC.  At most ``REQUESTS_AT_ONCE`` requests are in flight.
    Returns one row per range with its status and landed records.
    """
    secret = os.environ.get(API_KEY_VARIABLE)
    pages = X.planned_pages(X.requested_ranges(_messages(spark, folder)))
    return extract_movies(
        pages,
        fetch or fetching.http_fetcher(spark.conf.get(API_URL_CONF), secret),
        store_root or new_run_folder(spark, "live"),
        run_date or f"{datetime.now(UTC):%Y-%m-%d}",
        wait_seconds=wait_seconds,
        concurrency=REQUESTS_AT_ONCE,
        secret=secret,
        per_task=REQUESTS_PER_TASK,
    )
