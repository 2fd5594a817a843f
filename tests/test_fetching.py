"""The retrying page scan and the extraction with made-up fetchers."""

from __future__ import annotations

import json
import time

import pytest
from pyspark import TaskContext

from cinelake.operators import extraction as X
from cinelake.operators import fetching
from cinelake.plans import extraction
from cinelake.sources.feeds import read_feed
from cinelake.sources.landing import read_landing
from tests.conftest import data_dir

# made up for the test: a key that must never appear in error texts
SECRET = "k-123-made-up"


def _pages(spark, numbers):
    return spark.createDataFrame([(1, 10, n) for n in numbers], "start_page bigint, end_page bigint, page_number bigint")


def test_retries_until_success_and_gives_up_after_the_limit(spark):
    def fetch(row, attempt):
        page = int(row["page_number"])
        if page == 1:
            return 200, json.dumps({"page": 1, "results": []})
        if page == 2:
            return (500, None) if attempt < 3 else (200, '{"page": 2, "results": [{"id": 7}]}')
        if page == 3:
            return 200, '{"page": 3, "results": [{"id": 1'
        raise OSError(f"connection refused for https://api.example/{page}?key={SECRET}")

    got = {
        r.page_number: r
        for r in fetching.fetch_pages(_pages(spark, [1, 2, 3, 4]), fetch, max_attempts=3, wait_seconds=0).collect()
    }
    assert (got[1].attempts, got[1].status, got[1].error) == (1, 200, None)
    assert (got[2].attempts, got[2].status, got[2].error) == (3, 200, None)
    assert json.loads(got[2].body)["results"] == [{"id": 7}]
    assert (got[3].attempts, got[3].error, got[3].body) == (3, "unusable body", None)
    assert got[4].attempts == 3 and got[4].status is None
    assert SECRET not in got[4].error and "***" in got[4].error


def test_concurrency_spreads_pages(spark):
    def fetch(row, attempt):
        return 200, "{}"

    out = fetching.fetch_pages(_pages(spark, range(1, 41)), fetch, wait_seconds=0, concurrency=4)
    assert out.rdd.getNumPartitions() == 4
    assert out.count() == 40


def test_extraction_spreads_pages_and_lands_the_usable_ones(spark, scratch):
    def fetch(row, attempt):
        # made up for the test: page 7 always fails, page 150 only at first
        page = int(row["page_number"])
        if page == 7 or (page == 150 and attempt == 1):
            return 500, None
        task = TaskContext.get().partitionId()
        return 200, json.dumps({"page": page, "results": [{"id": page, "title": f"{task}"}]})

    ranges = spark.createDataFrame([(1, 100), (101, 200), (201, 300)], "start_page bigint, end_page bigint")
    report = extraction.extract_movies(
        X.planned_pages(ranges), fetch, scratch, "2024-03-09", wait_seconds=0, concurrency=6
    )
    got = {r.start_page: (r.pages, r.failed_pages, r.status, r.landed_rows) for r in report.collect()}
    assert got == {1: (100, 1, 500, 99), 101: (100, 0, 200, 100), 201: (100, 0, 200, 100)}
    tasks = read_landing(spark, scratch + "/landing", "2024-03-09").groupBy("Titulo").count().collect()
    assert len(tasks) == 6 and max(r["count"] for r in tasks) < 100


def test_tasks_overlap_requests_within_one_limit(spark, tmp_path):
    """Every request leaves a file with the times it ran; the files tell how many ran at once."""
    folder = str(tmp_path)

    def fetch(row, attempt):
        begun = time.time()
        time.sleep(0.2)
        with open(f"{folder}/{int(row['page_number'])}", "w", encoding="utf-8") as times:
            times.write(f"{begun} {time.time()} {TaskContext.get().partitionId()}")
        return 200, "{}"

    found = fetching.fetch_pages(_pages(spark, range(60)), fetch, wait_seconds=0, concurrency=7, per_task=3)
    assert {row.page_number for row in found.collect()} == set(range(60))
    runs = [(float(a), float(b), task) for a, b, task in (path.read_text().split() for path in tmp_path.iterdir())]
    at_once = lambda runs: max(sum(a <= begun < b for a, b, _ in runs) for begun, _, _ in runs)
    assert 3 < at_once(runs) <= 7
    assert {at_once([run for run in runs if run[2] == task]) for task in {run[2] for run in runs}} == {3}


def test_live_extraction_fetches_what_the_inbox_asks_for(spark, scratch):
    def fetch(row, attempt):
        page = int(row["page_number"])
        return 200, json.dumps({"page": page, "results": [{"id": page, "title": f"made up {page}"}]})

    folder = data_dir("sf0.001")
    report = extraction.live_movie_extraction(spark, folder, fetch, "2024-03-09", scratch, wait_seconds=0).collect()
    ranges = X.requested_ranges(X.decode_range_messages(read_feed(spark, folder, "range_inbox"))).collect()
    assert {(r.start_page, r.end_page) for r in report} == {tuple(r) for r in ranges}
    assert all((r.status, r.landed_rows) == (200, r.end_page - r.start_page + 1) for r in report)
