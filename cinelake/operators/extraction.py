"""The paged API extraction (bronze layer), rebuilt over its two logs.

Inputs are the queue deliveries of page-range messages (``range_inbox``) and the
log of page fetch attempts (``api_pages``).  Everything below is a DataFrame plan:
bodies are validated and parsed by Spark's JSON expressions inside the JVM, and
each page is reduced to one outcome row by partial aggregation before any join,
so page bodies cross the network at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import is_json_object, json_has_key, landing_key

# Fields of one element of a page's "results" array, with the types they are read as.
PAGE_SCHEMA = (
    "results array<struct<id: bigint, title: string, release_date: string, overview: string, "
    "vote_count: bigint, vote_average: double, popularity: double>>"
)
RANGE_SCHEMA = "start_page bigint, end_page bigint"

# Columns of a landed movie record: output name and the API field it comes from.
# The vote count is landed twice, once under each of its two names.
LANDED_FIELDS = (
    ("Titulo", "title"),
    ("Data de lançamento", "release_date"),
    ("Visão geral", "overview"),
    ("Votos", "vote_count"),
    ("Média de votos", "vote_average"),
    ("Popularidade", "popularity"),
    ("vote_count", "vote_count"),
)

# Pages per block when runs of failed pages are looked for.
RUN_BLOCK = 10_000
DEFAULT_RANGE_WIDTH = 100
# Pages per bucket when matching pages to the ranges that contain them.
RANGE_MATCH_BUCKET = 1024


def result_count_of(body) -> F.Column:
    """Elements of a body's ``results`` array; 0 when the key is absent, null or not an array."""
    return F.coalesce(F.json_array_length(F.get_json_object(body, "$.results")), F.lit(0))


def page_fetch_outcome(api_pages: DataFrame) -> DataFrame:
    """One row per requested page: attempts, last status, usable response, result count.

    Identical log rows count once: every aggregate here (distinct attempts, highest,
    lowest) ignores repeats, so the log needs no separate de-duplication pass.  The
    response is the status-200 attempt with the
    lowest number (ties between logged bodies go to the smallest text); it is usable
    when its body is one complete JSON object.  Bodies are graded where they are
    read; only status-200 bodies travel, one per page and partition after the
    partial aggregation.
    """
    body = F.col("body")
    response = F.when(
        F.col("status") == 200,
        F.struct(
            F.col("attempt"),
            body.alias("body"),
            is_json_object(body).alias("usable"),
            json_has_key(body, "results").alias("has_results"),
            result_count_of(body).alias("result_count"),
        ),
    )
    graded = api_pages.select("page_number", "attempt", "status", response.alias("response"))
    per_attempt = graded.groupBy("page_number", "attempt").agg(
        F.max("status").alias("status"), F.min("response").alias("response")
    )
    per_page = per_attempt.groupBy("page_number").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("attempt", "status")).getField("status").alias("last_status"),
        F.min("response").alias("response"),
    )
    usable = F.coalesce(F.col("response.usable"), F.lit(False))
    return per_page.select(
        "page_number",
        "attempts",
        "last_status",
        usable.alias("usable"),
        F.when(usable, F.col("response.result_count")).cast("bigint").alias("result_count"),
        F.col("response").isNotNull().alias("has_success"),
        F.coalesce(F.col("response.has_results"), F.lit(False)).alias("has_results"),
    )


def page_responses(api_pages: DataFrame) -> DataFrame:
    """The usable response body of each page: its lowest status-200 attempt, if complete."""
    first_success = (
        api_pages.filter(F.col("status") == 200)
        .groupBy("page_number")
        .agg(F.min(F.struct("attempt", "body")).alias("r"))
        .select("page_number", F.col("r.body").alias("body"))
    )
    return first_success.filter(is_json_object("body"))


def unnest_results(api_pages: DataFrame) -> DataFrame:
    """One typed row per element of each usable page's ``results`` array, with its position."""
    return unnest_bodies(page_responses(api_pages))


def unnest_bodies(responses: DataFrame) -> DataFrame:
    """One typed row per element of the ``results`` array of each (page_number, body) row."""
    parsed = responses.select(
        "page_number", F.from_json("body", PAGE_SCHEMA).getField("results").alias("results")
    )
    return parsed.select("page_number", F.posexplode("results").alias("position", "r")).select(
        "page_number",
        F.col("position").cast("int").alias("position"),
        F.col("r.id").alias("movie_id"),
        F.col("r.title").alias("title"),
        F.col("r.release_date").alias("release_date"),
        F.col("r.overview").alias("overview"),
        F.col("r.vote_count").alias("vote_count"),
        F.col("r.vote_average").alias("vote_average"),
        F.col("r.popularity").alias("popularity"),
    )


def api_movie_catalogue(records: DataFrame) -> DataFrame:
    """Distinct movies of the extract: appearances, first page and fields where first seen."""
    first = F.min(
        F.struct("page_number", "position", "title", "release_date", "vote_count", "vote_average", "popularity")
    )
    return (
        records.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("appearances"), first.alias("f"))
        .select(
            "movie_id",
            "appearances",
            F.col("f.page_number").alias("first_page"),
            F.col("f.title").alias("title"),
            F.col("f.release_date").alias("release_date"),
            F.col("f.vote_count").alias("vote_count"),
            F.col("f.vote_average").alias("vote_average"),
            F.col("f.popularity").alias("popularity"),
        )
    )


def page_ranges(api_pages: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Consecutive inclusive ranges of ``width`` pages covering 1 to the largest page requested."""
    last = api_pages.agg(F.max("page_number").alias("p"))
    indexed = last.filter(F.col("p") >= 1).select(
        "p", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("p") - 1) / width))).alias("range_index")
    )
    start = F.col("range_index") * width + 1
    return indexed.select(
        "range_index",
        start.alias("start_page"),
        F.least(start + width - 1, F.col("p")).alias("end_page"),
    )


def decode_range_messages(range_inbox: DataFrame) -> DataFrame:
    """One row per message of every delivery, with the page range its JSON body names.

    A body that is not one complete JSON object holding both pages as integers
    gives null pages and ``valid`` false; ``valid`` also needs start <= end.
    """
    messages = range_inbox.select("delivery_id", "delivered_at", F.inline("records"))
    parsed = F.from_json("body", RANGE_SCHEMA)
    start, end = parsed.getField("start_page"), parsed.getField("end_page")
    whole = is_json_object("body") & start.isNotNull() & end.isNotNull()
    return messages.select(
        "delivery_id",
        "delivered_at",
        "message_id",
        "receive_count",
        F.when(whole, start).alias("start_page"),
        F.when(whole, end).alias("end_page"),
        F.coalesce(whole & (start <= end), F.lit(False)).alias("valid"),
    )


def requested_ranges(messages: DataFrame) -> DataFrame:
    """Distinct page ranges of the valid messages, however many deliveries carried them."""
    return messages.filter("valid").select("start_page", "end_page").distinct()


def refetch_ranges(ranges: DataFrame, outcomes: DataFrame, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """New page ranges, with their queue messages, over the pages of ``ranges`` without a usable response.

    Failed pages with consecutive numbers form a run, and each run is cut into ranges of
    ``width`` pages.  Runs are found per block of pages; only those that touch the border
    of a block, at most two for each, are compared across blocks.
    """
    page = F.col("page_number")
    asked = ranges.select(F.explode(F.sequence("start_page", "end_page")).alias("page_number")).distinct()
    failed = asked.join(outcomes.filter("usable").select("page_number"), "page_number", "left_anti")
    block = F.floor(page / RUN_BLOCK)
    step = page - F.row_number().over(Window.partitionBy(block).orderBy(page))
    runs = failed.select(page, block.alias("block"), step.alias("run")).groupBy("block", "run")
    runs = runs.agg(F.min(page).alias("first"), F.max(page).alias("last"))
    at_border = (F.col("first") % RUN_BLOCK == 0) | ((F.col("last") + 1) % RUN_BLOCK == 0)
    in_order = Window.orderBy("first")
    begins = F.coalesce((F.col("first") != F.lag("last").over(in_order) + 1).cast("int"), F.lit(1))
    border = runs.filter(at_border).withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order))
    border = border.groupBy("run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    whole = runs.filter(~at_border).select("first", "last").union(border.select("first", "last"))
    starts = whole.select("last", F.explode(F.sequence("first", "last", F.lit(width).cast("bigint"))).alias("start_page"))
    cut = starts.select("start_page", F.least(F.col("start_page") + (width - 1), "last").alias("end_page"))
    return cut.withColumn("body", F.format_string('{"start_page": %d, "end_page": %d}', "start_page", "end_page"))


def planned_pages(ranges: DataFrame) -> DataFrame:
    """One row (start_page, end_page, page_number) per page of each range."""
    return ranges.select("start_page", "end_page", F.explode(F.sequence("start_page", "end_page")).alias("page_number"))


def pages_in_ranges(ranges: DataFrame, pages: DataFrame, bucket: int = RANGE_MATCH_BUCKET) -> DataFrame:
    """Pair each range with the pages inside it, by an equi-join on page buckets.

    A range is expanded to the buckets it overlaps (one row per ``bucket`` pages), not
    to its pages, and each page is looked up in its own bucket only.
    """
    spans = ranges.select(
        "start_page",
        "end_page",
        F.explode(
            F.sequence(
                F.floor(F.col("start_page") / bucket).cast("bigint"),
                F.floor(F.col("end_page") / bucket).cast("bigint"),
            )
        ).alias("bucket"),
    )
    bucketed = pages.withColumn("bucket", F.floor(F.col("page_number") / bucket).cast("bigint"))
    return spans.join(bucketed, "bucket").filter(
        F.col("page_number").between(F.col("start_page"), F.col("end_page"))
    )


def range_ingest_status(messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per requested range: pages, pages without a usable response, status and records."""
    ranges = requested_ranges(messages)
    usable = outcomes.filter("usable").select("page_number", "result_count")
    matched = pages_in_ranges(ranges, usable).groupBy("start_page", "end_page").agg(
        F.count(F.lit(1)).alias("usable_pages"), F.sum("result_count").alias("records")
    )
    pages = F.col("end_page") - F.col("start_page") + 1
    failed = pages - F.coalesce(F.col("usable_pages"), F.lit(0))
    return ranges.join(matched, ["start_page", "end_page"], "left").select(
        "start_page",
        "end_page",
        pages.alias("pages"),
        failed.alias("failed_pages"),
        F.when(failed == 0, F.lit(200)).otherwise(F.lit(500)).cast("bigint").alias("status"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def quarantine_pages(outcomes: DataFrame) -> DataFrame:
    """Pages that cannot be landed and why: no success, a bad body, or no results key."""
    reason = (
        F.when(~F.col("has_success"), "no_success")
        .when(~F.col("usable"), "bad_body")
        .when(~F.col("has_results"), "no_results")
    )
    return outcomes.select("page_number", reason.alias("reason"), "last_status", "attempts").filter(
        F.col("reason").isNotNull()
    )


def extract_movies(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Records of the requested ranges, projected to the landed movie fields."""
    ranges = requested_ranges(messages)
    inside = pages_in_ranges(ranges, records)
    return inside.select(
        "start_page",
        "end_page",
        "page_number",
        "position",
        *[F.col(src).alias(name) for name, src in LANDED_FIELDS],
    )


def landed_ranges(landed: DataFrame, run_date: str, ranges: DataFrame) -> DataFrame:
    """Per range that was to be landed: its object key for the run date and the records read back."""
    keys = ["start_page", "end_page"]
    counts = landed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return ranges.join(counts, keys, "left").select(
        *keys,
        landing_key(F.lit(run_date).cast("date"), *keys).alias("landing_key"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def run_date_of(api_pages: DataFrame) -> str:
    """UTC date of the latest fetch in the log: the date an extraction run lands under."""
    day = api_pages.agg(F.date_format(F.to_utc_timestamp(F.max("fetched_at"), F.current_timezone()), "yyyy-MM-dd"))
    return day.first()[0]
