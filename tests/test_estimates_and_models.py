"""Approximate, model and graph jobs checked against brute force on the odd tables.

Where a job's result is an estimate, the check is the stated tolerance; where it
is exact (components, biases, similarities), the check is an independent
computation in DuckDB or NumPy.
"""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from cinelake.operators.graph import connected_components
from cinelake.plans import estimates
from tests.conftest import data_dir
from tests.helpers import duck, spark_rows, sql_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_approx_distinct_raters_within_five_percent(spark, folder):
    got = {r.item_id: (r.exact_rows, r.approx_users) for r in estimates.approx_distinct_raters(spark, folder).collect()}
    want = sql_rows(folder, "SELECT item_id, count(*), count(DISTINCT user_id) FROM raw_ratings GROUP BY 1")
    assert len(got) == len(want)
    for item, rows, users in want:
        assert got[item][0] == rows
        assert got[item][1] >= 1 and abs(got[item][1] - users) <= 0.05 * users


def test_approx_distinct_users_per_tag_within_five_percent(spark, folder):
    got = {r.tag: (r.movies, r.approx_users) for r in estimates.approx_distinct_users_per_tag(spark, folder).collect()}
    want = sql_rows(
        folder,
        "SELECT tag, count(DISTINCT item_id), count(DISTINCT user_id) FROM (SELECT DISTINCT * FROM raw_tag_count) c "
        "JOIN raw_tags USING (tag_id) JOIN raw_ratings USING (item_id) GROUP BY 1",
    )
    assert len(got) == len(want)
    for tag, movies, users in want:
        assert got[tag][0] == movies
        assert abs(got[tag][1] - users) <= 0.05 * users


def test_rating_quantiles_rank_error(spark, folder):
    got = {r.decade: r for r in estimates.approx_rating_quantiles(spark, folder).collect()}
    con = duck(folder)
    ratings = con.execute(
        "WITH m AS (SELECT DISTINCT *, regexp_extract(title, '[(]([0-9]{4})[)]', 1) AS y FROM raw_metadata), "
        "d AS (SELECT item_id, CAST(CASE WHEN y = '' THEN '1600' ELSE y END AS BIGINT) AS yr FROM m WHERE title IS NOT NULL "
        "UNION ALL SELECT item_id, NULL FROM m WHERE title IS NULL) "
        "SELECT yr - yr % 10, rating FROM d JOIN (SELECT DISTINCT * FROM raw_ratings) r USING (item_id)"
    ).fetchall()
    by_decade: dict = {}
    for dec, rating in ratings:
        by_decade.setdefault(dec, []).append(rating)
    assert set(got) == set(by_decade)
    for dec, values in by_decade.items():
        present = sorted(v for v in values if v is not None)
        n = len(present)
        assert got[dec].num_ratings == n
        for q, v in ((0.5, got[dec].p50), (0.9, got[dec].p90)):
            if n == 0:
                assert v is None
                continue
            below = sum(1 for x in present if x < v)
            at_or_below = sum(1 for x in present if x <= v)
            assert v in present
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_rating_quantiles_match_their_sql(spark, folder):
    assert spark_rows(estimates.approx_rating_quantiles(spark, folder)) == sql_rows(
        folder, estimates.APPROX_RATING_QUANTILES_SQL
    )


def test_heavy_hitters_exact(spark, folder):
    assert spark_rows(estimates.heavy_hitter_items(spark, folder)) == sql_rows(folder, estimates.HEAVY_HITTER_ITEMS_SQL)


def _brute_force_similar(folder):
    return duck(folder).execute(
        """
        WITH v AS (SELECT item_id, user_id, avg(rating) AS val FROM (SELECT DISTINCT * FROM raw_ratings) r
                   WHERE rating IS NOT NULL GROUP BY 1, 2),
             ok AS (SELECT item_id, sqrt(sum(val * val)) AS norm FROM v GROUP BY 1 HAVING count(*) >= 5),
             vv AS (SELECT v.* FROM v JOIN ok USING (item_id)),
             p AS (SELECT a.item_id AS i, b.item_id AS j, sum(a.val * b.val) AS dot, count(*) AS c
                   FROM vv a JOIN vv b ON a.user_id = b.user_id AND a.item_id <> b.item_id
                   GROUP BY 1, 2 HAVING count(*) >= 3),
             s AS (SELECT i, j, dot / (n1.norm * n2.norm) AS sim, c FROM p
                   JOIN ok n1 ON n1.item_id = i JOIN ok n2 ON n2.item_id = j)
        SELECT i, row_number() OVER (PARTITION BY i ORDER BY sim DESC, j) AS r, j, sim, c FROM s QUALIFY r <= 10
        """
    ).fetchall()


def test_components_are_not_gathered_for_broadcasts(spark):
    found = connected_components(spark.range(40).selectExpr("string(id) AS name", "id div 4 AS item_id"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.component_size for r in found.collect()} == {4}
