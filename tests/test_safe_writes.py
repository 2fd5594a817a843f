"""Failed, repeated and clashing writes: what was stored before stays readable."""

import shutil

import pytest
from pyspark.sql import functions as F

from cinelake.plans import extraction
from cinelake.sources.landing import read_landing, write_landing
from cinelake.sources.tables import SILVER_TAGS, MissingTable, TableSpec, TableStore, TableTaken
from tests.conftest import data_dir


def test_failed_overwrite_keeps_the_old_rows(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(MissingTable):
        store.read(SILVER_TAGS)
    tags = spark.createDataFrame([(1, "a"), (2, "b")], SILVER_TAGS.schema)
    store.append(tags, SILVER_TAGS)
    broken = tags.withColumn("tag", F.when(F.col("tag_id") == 2, F.raise_error(F.lit("broken batch"))).otherwise("x"))
    with pytest.raises(Exception, match="broken batch"):
        store.overwrite(broken, SILVER_TAGS)
    assert sorted(r.tag for r in store.read(SILVER_TAGS).collect()) == ["a", "b"]
    store.overwrite(store.read(SILVER_TAGS).filter("tag_id = 1"), SILVER_TAGS)
    assert store.read(SILVER_TAGS).count() == 1


def test_failed_overwrite_keeps_the_old_rows_in_the_catalog(spark, scratch):
    store = TableStore(spark, scratch)
    spec = TableSpec("silver", "parted", "v bigint, part bigint", "part")
    rows = lambda n: spark.range(n).selectExpr("id AS v", "id % 3 AS part")
    seen = lambda: sorted(r.v for r in spark.table("silver.parted").collect())
    store.overwrite(rows(5), spec)
    store.register(spec)
    failing = rows(9).withColumn("v", F.when(F.col("v") == 8, F.raise_error(F.lit("broken batch")).cast("bigint")).otherwise(-1))
    for size in (4, 7, 2):
        with pytest.raises(Exception, match="broken batch"):
            store.overwrite(failing, spec)
        assert seen() == sorted(r.v for r in store.read(spec).collect())
        store.overwrite(rows(size), spec)
        assert seen() == list(range(size))
        assert store.partitions(spec).count() == min(size, 3)
        assert sorted(r.v for r in TableStore(spark, scratch).read(spec).collect()) == list(range(size))
    # A run that ended between publishing the rows and pointing the catalog at them.
    unregistered = TableStore(spark, scratch)
    unregistered._refresh_if_registered = lambda spec: None
    unregistered.overwrite(rows(6), spec)
    assert seen() == [0, 1]
    store.append(rows(1), spec)
    assert seen() == [0, 0, 1, 2, 3, 4, 5]


def test_registration_leaves_other_tables_alone(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS silver")
    spark.sql("DROP TABLE IF EXISTS silver.tags")
    spark.createDataFrame([(7, "kept")], SILVER_TAGS.schema).write.saveAsTable("silver.tags")
    store = TableStore(spark, scratch)
    store.append(spark.createDataFrame([(1, "a")], SILVER_TAGS.schema), SILVER_TAGS)
    for replace in (False, True):
        with pytest.raises(TableTaken):
            store.register(SILVER_TAGS, replace=replace)
    assert spark.table("silver.tags").first().tag == "kept"
    spark.sql("DROP TABLE silver.tags")
    store.register(SILVER_TAGS)
    one_run = TableStore(spark, f"{scratch}/run", scratch=True)
    with pytest.raises(TableTaken):
        one_run.register(SILVER_TAGS, replace=True)
    TableStore(spark, f"{scratch}/moved").register(SILVER_TAGS, replace=True)
    spark.sql("DROP TABLE silver.tags")


def test_a_range_without_records_loses_its_old_ones(spark, scratch, sf0001):
    extraction.land_json(spark, sf0001, "2024-03-09", scratch).collect()
    before = read_landing(spark, scratch, "2024-03-09").cache()
    ranges = before.select("start_page", "end_page").distinct()
    first = before.agg(F.min("start_page")).first()[0]
    assert before.count()
    write_landing(before.filter(F.col("start_page") != first), scratch, "2024-03-09", ranges)
    left = spark.read.json(scratch).filter("run_date = '2024-03-09'")
    assert left.count() == before.filter(F.col("start_page") != first).count()
