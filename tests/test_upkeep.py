"""Compaction: fewer files, the same rows, also when a run breaks off."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from cinelake.plans import upkeep
from cinelake.session import OPEN_FILES_CONF
from cinelake.sources import tables
from cinelake.sources.tables import TableSpec, TableStore
from tests.conftest import data_dir
from tests.helpers import spark_rows, sql_rows

PARTED = TableSpec("silver", "upkept", "v bigint, part string", "part")


def filled(spark, root):
    """Three appends of equal rows; the partition ``alone`` gets a single file."""
    store = TableStore(spark, root)
    for _ in range(3):
        store.append(spark.range(20).selectExpr("id AS v", "element_at(array('a b', 'c+d', NULL, '007'), int(id % 4) + 1) AS part"), PARTED)
    store.append(spark.range(5).selectExpr("id AS v", "'alone' AS part"), PARTED)
    return store


def files(store):
    return Counter(row.partition for row in store.partition_files(PARTED).collect())


def paths(store):
    return set(store.read(PARTED).select("_metadata.file_path").distinct().toPandas()["file_path"])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_equals_its_sql(spark, folder):
    want = sql_rows(data_dir(folder), upkeep.COMPACT_SILVER_RATINGS_SQL)
    assert spark_rows(upkeep.compact_silver_ratings(spark, data_dir(folder))) == want


def test_compaction_keeps_rows_and_leaves_large_files_alone(spark, scratch):
    store = filled(spark, scratch)
    rows, old = spark_rows(store.read(PARTED)), paths(store)
    assert sorted(files(store).values()) == [1, 3, 3, 3, 3]
    store.compact(PARTED)
    assert set(files(store).values()) == {1} and spark_rows(store.read(PARTED)) == rows
    compacted = paths(store)
    assert {path.split("/")[-2] for path in compacted & old} == {"part=alone"}
    store.compact(PARTED)
    assert paths(store) == compacted


@pytest.mark.parametrize("step", ["_save_partitions", "_mark"])
@pytest.mark.parametrize("call", [1, 2])
def test_a_compaction_that_breaks_off_keeps_every_row_once(spark, scratch, monkeypatch, step, call):
    store = filled(spark, scratch)
    rows = spark_rows(store.read(PARTED))
    whole, calls = getattr(TableStore, step), []

    def breaks(self, *args):
        calls.append(args)
        if len(calls) == call:
            raise RuntimeError("broken off")
        return whole(self, *args)

    with monkeypatch.context() as broken:
        broken.setattr(TableStore, step, breaks)
        with pytest.raises(RuntimeError, match="broken off"):
            store.compact(PARTED)
    again = TableStore(spark, scratch)
    assert spark_rows(again.read(PARTED)) == rows
    again.append(spark.createDataFrame([(99, "alone")], PARTED.schema), PARTED)
    assert again.read(PARTED).count() == len(rows) + 1
    again.compact(PARTED)
    assert set(files(again).values()) == {1} and again.read(PARTED).count() == len(rows) + 1


def test_compaction_sorts_no_rows(spark, scratch, monkeypatch):
    store, settings, whole = filled(spark, scratch), [], DataFrameWriter.save
    store.compact(PARTED)
    store.append(spark.createDataFrame([(99, "alone")], PARTED.schema), PARTED)

    def save(self, path):
        settings.append((path.split("/")[-1], spark.conf.get(OPEN_FILES_CONF)))
        whole(self, path)

    monkeypatch.setattr(DataFrameWriter, "save", save)
    store.compact(PARTED)
    assert settings[:2] == [("merged", "1"), ("a", "1")] and spark.conf.get(OPEN_FILES_CONF) == "0"


def test_merged_files_are_put_in_place_without_a_shuffle(spark, scratch, monkeypatch):
    store, plans, whole = filled(spark, scratch), [], TableStore._save_partitions

    def save(self, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        whole(self, df, *args)

    monkeypatch.setattr(TableStore, "_save_partitions", save)
    store.compact(PARTED)
    assert ["Exchange" in plan for plan in plans] == [True, False]


def test_large_partitions_get_several_files_of_fitting_size(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    monkeypatch.setattr(tables, "FILE_BYTES", 50_000)
    for n in range(12):
        # Equal rows in every append: the merged files are far smaller than those before them.
        store.append(spark.range(4000).selectExpr("id * 7919 AS v", "'same' AS part"), PARTED)
        store.append(spark.range(4000).selectExpr(f"xxhash64(id, {n}) AS v", "if(id < 3900, NULL, 'few') AS part"), PARTED)
    rows = spark_rows(store.read(PARTED).groupBy("v", "part").count())
    store.compact(PARTED)
    assert spark_rows(store.read(PARTED).groupBy("v", "part").count()) == rows
    sizes = {}
    for found in store.partition_files(PARTED).collect():
        sizes.setdefault(found.partition, []).append(found.bytes)
    assert len(sizes["part=__HIVE_DEFAULT_PARTITION__"]) > 2 and len(sizes["part=few"]) == 1
    assert all(sum(sorted(found)[:2]) > 50_000 for found in sizes.values() if len(found) > 1)
    compacted = paths(store)
    store.compact(PARTED)
    assert paths(store) == compacted
