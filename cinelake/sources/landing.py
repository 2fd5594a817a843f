"""Landing of extracted movie records as JSON Lines, one folder per run date and page range."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.extraction import LANDED_FIELDS

LANDED_SCHEMA = (
    "`Titulo` string, `Data de lançamento` string, `Visão geral` string, `Votos` bigint, "
    "`Média de votos` double, `Popularidade` double, `vote_count` bigint, "
    "run_date string, start_page bigint, end_page bigint"
)


def write_landing(movies: DataFrame, root: str, run_date: str, ranges: DataFrame | None = None) -> None:
    """Land movie records as JSON Lines, one folder per run date and page range.

    Dynamic partition overwrite replaces only the ranges present in ``movies`` for
    that date; other ranges and dates stay.  Null fields are written as JSON null.
    ``ranges`` lists all ranges that were asked for: those without any record are
    replaced by a blank file, so records of an earlier run do not outlive them.
    """
    keys = ["start_page", "end_page"]

    def replacing(rows: DataFrame) -> DataFrameWriter:
        dated = rows.withColumn("run_date", F.lit(run_date)).hint("rebalance", *map(F.col, keys))
        writer = dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        return writer.partitionBy("run_date", *keys)

    records = movies.select(*[F.col(f"`{name}`") for name, _ in LANDED_FIELDS], *keys)
    replacing(records).option("ignoreNullFields", "false").json(root)
    if ranges is not None:
        blank = ranges.select(*keys).distinct().join(movies.select(*keys).distinct(), keys, "left_anti")
        replacing(blank.select(F.lit("").alias("value"), *keys)).text(root)


def read_landing(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).json(root).filter(F.col("run_date") == run_date)
