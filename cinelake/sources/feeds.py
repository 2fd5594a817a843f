"""Readers for the raw inputs.

The raw feeds arrive as Parquet files named after the feed inside one folder
(``<folder>/raw_ratings.parquet`` ...).  They are read with their stored schema so
every delivered column reaches the cleaning jobs, which compare whole rows.
JSON Lines deliveries are parsed line by line.  A malformed line gives no row; its text
is set aside, so that it can be repaired and delivered again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.columns import is_json_object

CORRUPT_RECORD = "_corrupt_record"

# Declared types of the raw feeds, used for JSON deliveries and stream readers.
RAW_SCHEMAS: dict[str, str] = {
    "raw_metadata": "item_id bigint, title string, directedBy string, starring string, dateAdded string",
    "raw_ratings": "item_id bigint, user_id bigint, rating double, rated_at timestamp",
    "raw_reviews": "item_id bigint, txt string",
    "raw_tags": "tag_id bigint, tag string",
    "raw_tag_count": "item_id bigint, tag_id bigint, num bigint",
    "range_inbox": (
        "delivery_id string, delivered_at timestamp, records array<struct<"
        "message_id: string, body: string, sent_at: timestamp, receive_count: bigint>>"
    ),
    "rating_arrivals": "item_id bigint, user_id bigint, rating double, rated_at timestamp, delivered_at timestamp",
    "api_pages": "page_number bigint, attempt bigint, fetched_at timestamp, status bigint, body string",
}

# A line with braces only at its ends holds nothing after its object.  Lines with N or I
# don't count: bare NaN and Infinity are no JSON, though from_json takes them.
FLAT_OBJECT = r"^[{][^{}NI]*+[}]\z"

CATALOGUE_FEEDS = ("raw_metadata", "raw_reviews", "raw_ratings", "raw_tag_count", "raw_tags")


# Session setting naming the format of the raw feeds: "parquet" (default) or "json".
RAW_FORMAT_CONF = "cinelake.rawFormat"


def feed_path(folder: str, name: str, feed_format: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{feed_format}"


def read_feed(spark: SparkSession, folder: str, name: str, feed_format: str | None = None) -> DataFrame:
    """One raw feed as delivered, every column kept.

    Parquet feeds are read with their stored schema.  JSON Lines feeds (``<name>.json``,
    a file or a folder of files) are read with the feed's declared types.  Their malformed
    lines are left out here; ``malformed_lines`` returns them.
    """
    if (feed_format or feeds_format(spark)) == "json":
        return parsed_lines(_lines(spark, folder, name), name).filter("row IS NOT NULL").select("row.*")
    return spark.read.parquet(feed_path(folder, name))


def feeds_format(spark: SparkSession) -> str:
    return spark.conf.get(RAW_FORMAT_CONF, "parquet").lower()


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.text(feed_path(folder, name, "json"))


def parsed_lines(lines: DataFrame, name: str) -> DataFrame:
    """Lines (``value``) of a feed, batch or stream, with the ``row`` each one holds; null if malformed.

    A line is well formed if it is one complete JSON object whose values have the feed's
    types.  Blank lines are left out.
    """
    schema = f"{RAW_SCHEMAS[name]}, {CORRUPT_RECORD} string"
    parsed = F.from_json("value", schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD})
    fields = T.StructType.fromDDL(RAW_SCHEMAS[name]).fieldNames()
    # Most lines are flat, so they are not parsed again to see whether more text follows the object.
    alone = F.col("value").rlike(FLAT_OBJECT) | is_json_object("value")
    whole = F.col(f"parsed.{CORRUPT_RECORD}").isNull() & alone
    row = F.when(whole, F.struct(*(F.col(f"parsed.{field}") for field in fields)))
    return lines.filter(F.trim("value") != "").select("value", parsed.alias("parsed")).select("value", row.alias("row"))


def malformed_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The exact text of every malformed line of a JSON feed, as ``line``."""
    return parsed_lines(_lines(spark, folder, name), name).filter("row IS NULL").select(F.col("value").alias("line"))


def _kept_per_delivery(rows: DataFrame, path: str, name: str, delivery: str) -> None:
    labelled = rows.select("*", F.lit(name).alias("feed"), F.lit(delivery).alias("delivery"))
    writer = labelled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("feed", "delivery").parquet(path)


def _read_per_delivery(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(f"{schema}, feed string, delivery string").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], f"{schema}, feed string, delivery string")


def set_aside(lines: DataFrame, root: str, name: str, delivery: str) -> None:
    """Keep malformed lines (``line``) of one delivery of a feed; the same delivery again replaces its lines."""
    _kept_per_delivery(lines, f"{root}/malformed_lines", name, delivery)


def lines_set_aside(spark: SparkSession, root: str) -> DataFrame:
    """All malformed lines kept under ``root``: line, feed, delivery."""
    return _read_per_delivery(spark, f"{root}/malformed_lines", "line string")


def count_lines(counts: DataFrame, root: str, name: str, delivery: str) -> None:
    """Keep the ``line_count`` of one delivery of a feed."""
    _kept_per_delivery(counts, f"{root}/line_counts", name, delivery)


def line_counts(spark: SparkSession, root: str) -> DataFrame:
    return _read_per_delivery(spark, f"{root}/line_counts", "line_count bigint")


def stream_feed(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed read as a stream of files; new files become new micro-batches.

    The feed may be one file, several files, or folders of part files, all named after it.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def stream_lines(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of a JSON feed read as a stream of files, as ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(f"{folder.rstrip('/')}/{name}*.json")


def read_json_lines(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """JSON Lines with a declared schema; malformed lines are kept with their text.

    The reader runs in permissive mode with a corrupt-record column, so a cut or
    garbled line yields nulls in every declared column and its exact text in
    ``_corrupt_record`` instead of failing the job or vanishing.
    """
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    if CORRUPT_RECORD not in struct.fieldNames():
        struct = T.StructType(list(struct.fields) + [T.StructField(CORRUPT_RECORD, T.StringType())])
    return (
        spark.read.schema(struct)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
        .json(path)
    )
