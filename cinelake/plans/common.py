"""Shared steps of the jobs: loading raw feeds and building silver frames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import cleaning
from cinelake.session import new_run_folder
from cinelake.sources.feeds import feeds_format, malformed_lines, read_feed, set_aside
from cinelake.sources.tables import TableStore


@dataclass
class Silver:
    """The five silver frames derived from one raw folder (not stored)."""

    metadata: DataFrame
    reviews: DataFrame
    ratings: DataFrame
    tag_count: DataFrame
    tags: DataFrame


def raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_feed(spark, folder, name)


def silver_metadata_frame(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_metadata(raw(spark, folder, "raw_metadata"))


def silver_reviews_frame(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_reviews(raw(spark, folder, "raw_reviews"))


def silver_ratings_frame(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_ratings(raw(spark, folder, "raw_ratings"))


def silver_tag_count_frame(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_tag_count(raw(spark, folder, "raw_tag_count"))


def silver_tags_frame(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_tags(raw(spark, folder, "raw_tags"))


def rating_deliveries(spark: SparkSession, folder: str) -> Iterator[tuple[datetime, DataFrame]]:
    """Each delivery of the live rating feed with its time of arrival, oldest first; there is one a day."""
    arrivals = raw(spark, folder, "rating_arrivals")
    for (delivered_at,) in arrivals.select("delivered_at").distinct().orderBy("delivered_at").collect():
        yield delivered_at, arrivals.filter(F.col("delivered_at") == F.lit(delivered_at)).drop("delivered_at")


def silver_frames(spark: SparkSession, folder: str) -> Silver:
    return Silver(
        metadata=silver_metadata_frame(spark, folder),
        reviews=silver_reviews_frame(spark, folder),
        ratings=silver_ratings_frame(spark, folder),
        tag_count=silver_tag_count_frame(spark, folder),
        tags=silver_tags_frame(spark, folder),
    )


def keep_malformed_lines(spark: SparkSession, folder: str, name: str, store: TableStore) -> None:
    """Set the malformed lines of a feed aside below the store's root; only JSON feeds can have any."""
    if feeds_format(spark) == "json":
        set_aside(malformed_lines(spark, folder, name), store.root, name, uuid.uuid4().hex)


def store_for(spark: SparkSession, job: str, store_root: str | None) -> TableStore:
    return TableStore(spark, store_root or new_run_folder(spark, job), scratch=store_root is None)


def run_together(steps: list[Callable[[], None]]) -> None:
    """Run independent Spark jobs at the same time from one session.

    Spark schedules jobs submitted from several threads side by side, so small
    jobs that each leave executors idle finish sooner together.  The first error
    is raised after all steps end.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    for future in futures:
        future.result()
