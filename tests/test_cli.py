"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import contextlib
import io

from cinelake.__main__ import jobs, main
from tests.conftest import data_dir


def test_run_one_job_to_a_folder(spark, tmp_path):
    target = str(tmp_path / "years")
    assert main(["extract_year", data_dir("sf0.001"), "--output", target]) == 0
    written = spark.read.parquet(target)
    assert written.columns == ["item_id", "title", "year"]
    assert written.count() == spark.read.parquet(data_dir("sf0.001") + "/raw_metadata.parquet").count()
