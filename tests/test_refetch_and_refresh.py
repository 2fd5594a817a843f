"""New ranges for failed pages, and one gold table refreshed from stored silver."""

import random

import pytest

from cinelake.operators import extraction as X
from cinelake.sources import tables as T


def test_refetch_ranges_cover_the_failed_pages(spark, monkeypatch):
    monkeypatch.setattr(X, "RUN_BLOCK", 10)
    pick = random.Random(5)
    usable = {n for n in range(1, 301) if pick.random() < 0.2 and not 100 < n < 150}
    ranges = spark.createDataFrame([(1, 120), (100, 200), (260, 290)], "start_page bigint, end_page bigint")
    outcomes = spark.createDataFrame([(n, n in usable) for n in range(1, 280)], "page_number bigint, usable boolean")
    failed = [n for n in [*range(1, 201), *range(260, 291)] if n not in usable or n >= 280]
    wanted, start = [], None
    for n in failed:
        if start is None or n != last + 1 or n == start + 7:
            start = n
            wanted.append([n, n])
        wanted[-1][1] = last = n
    found = X.refetch_ranges(ranges, outcomes, 7).orderBy("start_page").collect()
    assert [[r.start_page, r.end_page] for r in found] == wanted
    assert found[0].body == '{"start_page": %d, "end_page": %d}' % tuple(wanted[0])
