"""Rater reports, the weekly chart from a stream, erased users, and merges that break off."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from cinelake.plans import erasure, reports
from tests.conftest import data_dir
from tests.helpers import spark_rows, sql_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name", [(reports, "rater_retention"), (reports, "ratings_with_history"), (erasure, "erase_users")])
def test_job_equals_its_sql(spark, module, name, folder):
    want = sql_rows(data_dir(folder), getattr(module, f"{name.upper()}_SQL"))
    assert spark_rows(getattr(module, name)(spark, data_dir(folder))) == want


def test_no_file_keeps_an_erased_rating(spark, sf0001, scratch):
    erasure.erase_users(spark, sf0001, store_root=scratch)
    files = glob.glob(f"{scratch}/silver/ratings/**/*.parquet", recursive=True)
    users = {user for file in files for user in pq.ParquetFile(file).read(["user_id"])["user_id"].to_pylist()}
    assert users and not any(user % 50 == 0 for user in users)
