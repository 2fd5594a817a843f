"""Streams over the extraction logs: page fetch outcomes and queue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions.columns import is_json_object, json_has_key, landing_key
from cinelake.operators import extraction as X
from cinelake.operators.extraction import RANGE_SCHEMA, result_count_of
from cinelake.sources.keyed import KeyedTable, replace_by_key
from cinelake.sources.landing import write_landing

PAGE_STATUS_SCHEMA = "page_number bigint, attempts bigint, last_status bigint, usable boolean, result_count bigint"
INBOX_SCHEMA = (
    "message_id string, deliveries bigint, first_delivered_at timestamp, max_receive_count bigint, "
    "start_page bigint, end_page bigint, valid boolean"
)


def page_status_stream(api_pages: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Track each page's fetch outcome as attempts arrive, in any order.

    Keyed state per page keeps the set of attempt numbers, the (attempt, status)
    of the highest attempt and the graded lowest status-200 response; all three
    ignore repeated log rows.  Changed pages replace their rows in the table.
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
    state = api_pages.groupBy("page_number").agg(
        F.collect_set("attempt").alias("attempt_set"),
        F.max(F.struct("attempt", "status")).alias("last"),
        F.min(response).alias("response"),
    )
    usable = F.coalesce(F.col("response.usable"), F.lit(False))
    outcome = state.select(
        "page_number",
        F.size("attempt_set").cast("bigint").alias("attempts"),
        F.col("last.status").alias("last_status"),
        usable.alias("usable"),
        F.when(usable, F.col("response.result_count")).cast("bigint").alias("result_count"),
    )
    merge = replace_by_key(["page_number"])
    return (
        outcome.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: table.merge(batch, merge))
        .trigger(availableNow=True)
        .start()
    )


def inbox_dedup_stream(range_inbox: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """One row per message of an at-least-once delivery stream, counting redeliveries."""
    messages = range_inbox.select("delivery_id", "delivered_at", F.inline("records"))
    state = messages.groupBy("message_id").agg(
        F.collect_set("delivery_id").alias("delivery_set"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("receive_count").alias("max_receive_count"),
        F.max("body").alias("body"),
    )
    parsed = F.from_json("body", RANGE_SCHEMA)
    start, end = parsed.getField("start_page"), parsed.getField("end_page")
    whole = is_json_object("body") & start.isNotNull() & end.isNotNull()
    rows = state.select(
        "message_id",
        F.size("delivery_set").cast("bigint").alias("deliveries"),
        "first_delivered_at",
        "max_receive_count",
        F.when(whole, start).alias("start_page"),
        F.when(whole, end).alias("end_page"),
        F.coalesce(whole & (start <= end), F.lit(False)).alias("valid"),
    )
    merge = replace_by_key(["message_id"])
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: table.merge(batch, merge))
        .trigger(availableNow=True)
        .start()
    )


INGEST_STATUS_SCHEMA = (
    "start_page bigint, end_page bigint, pages bigint, failed_pages bigint, status bigint, records bigint, "
    "landing_key string"
)


def range_ingest_stream(
    range_inbox: DataFrame,
    api_pages: DataFrame,
    landing_root: str,
    status: KeyedTable,
    checkpoint: str,
    run_date: str,
) -> StreamingQuery:
    """Ingest each page-range message as it arrives: land its records, record its status.

    For every micro-batch of deliveries, the valid ranges are decoded, the fetch
    log is narrowed to their pages, the records of usable pages are landed under
    the run date (replacing only those ranges), and each range's status replaces
    its previous status row.  A redelivered or replayed message rewrites the same
    files and rows, so at-least-once delivery leaves one copy.
    """

    def apply(batch: DataFrame, _epoch: int) -> None:
        messages = X.decode_range_messages(batch)
        ranges = X.requested_ranges(messages).checkpoint(eager=True)
        wanted = X.pages_in_ranges(ranges, api_pages.select("page_number").distinct()).select("page_number")
        log = api_pages.join(wanted.distinct(), "page_number", "left_semi")
        movies = X.extract_movies(messages, X.unnest_results(log))
        write_landing(movies, landing_root, run_date, ranges)
        report = X.range_ingest_status(messages, X.page_fetch_outcome(log)).withColumn(
            "landing_key", landing_key(F.lit(run_date).cast("date"), "start_page", "end_page")
        )
        status.merge(report, replace_by_key(["start_page", "end_page"]))

    return (
        range_inbox.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
