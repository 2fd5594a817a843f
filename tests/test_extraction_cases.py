"""Extraction and landing cases on small rows built by the tests.

All page bodies, messages and JSON lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from cinelake.operators import extraction as X
from cinelake.plans import extraction
from cinelake.sources.feeds import read_json_lines
from cinelake.sources.landing import read_landing, write_landing

PAGE_SCHEMA = "page_number bigint, attempt bigint, fetched_at timestamp, status bigint, body string"
INBOX_SCHEMA = (
    "delivery_id string, delivered_at timestamp, records array<struct<message_id: string, body: string, "
    "sent_at: timestamp, receive_count: bigint>>"
)
T0 = dt.datetime(2024, 3, 9, 12, 0, 0)


def pages(spark, rows):
    return spark.createDataFrame([(p, a, T0, s, b) for p, a, s, b in rows], PAGE_SCHEMA)


def test_page_ranges_cover_the_pages(spark):
    five_hundred = X.page_ranges(pages(spark, [(500, 1, 200, "{}")])).orderBy("range_index").collect()
    assert [(r.start_page, r.end_page) for r in five_hundred] == [
        (1, 100), (101, 200), (201, 300), (301, 400), (401, 500)
    ]
    two_fifty = X.page_ranges(pages(spark, [(250, 1, 200, "{}"), (3, 1, 200, "{}")])).collect()
    assert max((r.start_page, r.end_page) for r in two_fifty) == (201, 250)
    assert [r.range_index for r in sorted(two_fifty)] == [0, 1, 2]


def test_deliveries_with_several_or_no_messages(spark):
    rec = [
        ("m1", '{"start_page": 1, "end_page": 100}', T0, 1),
        ("m2", '{"start_page": 101, "end_page": 200}', T0, 1),
    ]
    inbox = spark.createDataFrame(
        [
            ("d1", T0, rec),
            ("d2", T0, []),
            ("d3", T0, [("m3", '{"start_page": 5, "end_pa', T0, 1)]),
            ("d4", T0, [("m4", '{"start_page": 9, "end_page": 3}', T0, 2)]),
        ],
        INBOX_SCHEMA,
    )
    got = {(r.delivery_id, r.message_id): (r.start_page, r.end_page, r.valid) for r in X.decode_range_messages(inbox).collect()}
    assert got == {
        ("d1", "m1"): (1, 100, True),
        ("d1", "m2"): (101, 200, True),
        ("d3", "m3"): (None, None, False),
        ("d4", "m4"): (9, 3, False),
    }


def test_results_missing_empty_or_partial(spark):
    body = json.dumps(
        {
            "page": 3,
            "results": [
                {"id": 1, "title": "Café", "overview": None, "vote_count": 4},
                {"id": 2, "title": "Café"},
                {},
            ],
        },
        ensure_ascii=True,
    )
    raw_accent = '{"page": 4, "results": [{"id": 5, "title": "Café"}]}'
    log = pages(
        spark,
        [
            (1, 1, 200, '{"page": 1, "total_pages": 9}'),
            (2, 1, 200, '{"page": 2, "results": []}'),
            (3, 1, 200, body),
            (4, 1, 200, raw_accent),
            (5, 1, 200, '{"page": 5, "results": [{"id": 9'),
            (6, 1, 500, None),
        ],
    )
    records = {(r.page_number, r.position): r for r in X.unnest_results(log).collect()}
    assert set(records) == {(3, 0), (3, 1), (3, 2), (4, 0)}
    assert records[(3, 0)].title == records[(3, 1)].title == records[(4, 0)].title == "Café"
    assert records[(3, 0)].overview is None and records[(3, 0)].vote_count == 4
    assert records[(3, 2)].movie_id is None and records[(3, 2)].title is None
    outcome = {r.page_number: (r.usable, r.result_count) for r in X.page_fetch_outcome(log).collect()}
    assert outcome == {1: (True, 0), 2: (True, 0), 3: (True, 3), 4: (True, 1), 5: (False, None), 6: (False, None)}
    reasons = {r.page_number: r.reason for r in X.quarantine_pages(X.page_fetch_outcome(log)).collect()}
    assert reasons == {1: "no_results", 5: "bad_body", 6: "no_success"}


def test_landing_a_range_twice_keeps_one_copy(spark, tmp_path):
    root = str(tmp_path / "landing")
    fields = [name for name, _ in X.LANDED_FIELDS]
    row = ["Café", "", None, 3, 6.5, 1.25, 3]
    schema = "start_page bigint, end_page bigint, " + ", ".join(
        f"`{name}` {kind}" for name, kind in zip(fields, ["string", "string", "string", "bigint", "double", "double", "bigint"])
    )
    movies = spark.createDataFrame([(1, 100, *row), (101, 200, *row)], schema)
    write_landing(movies, root, "2024-03-09")
    write_landing(movies.filter("start_page = 1"), root, "2024-03-09")
    write_landing(movies.filter("start_page = 1"), root, "2024-03-10")
    landed = read_landing(spark, root, "2024-03-09")
    assert sorted((r.start_page, r.end_page) for r in landed.collect()) == [(1, 100), (101, 200)]
    lines = []
    for folder, _, files in os.walk(root):
        lines += [open(os.path.join(folder, f), encoding="utf-8").read() for f in files if f.endswith(".json")]
    assert any('"Visão geral":null' in text for text in lines)


def test_malformed_json_line_is_kept(spark, tmp_path):
    path = tmp_path / "feed.jsonl"
    path.write_text('{"item_id": 1, "title": "A (1999)"}\n{"item_id": 2, "title": "B\n{"item_id": 3}\n', encoding="utf-8")
    rows = read_json_lines(spark, str(path), "item_id bigint, title string").collect()
    assert len(rows) == 3
    bad = [r for r in rows if r._corrupt_record is not None]
    assert len(bad) == 1 and bad[0].item_id is None and bad[0]._corrupt_record == '{"item_id": 2, "title": "B'


def test_land_json_job_reads_back_every_range(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    root = str(tmp_path / "landing")
    first = extraction.land_json(spark, folder, run_date="2024-03-09", landing_root=root).collect()
    second = extraction.land_json(spark, folder, run_date="2024-03-09", landing_root=root).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert {r.landing_key for r in first} >= {"tmdb/movies/2024/03/09/filmes_1_100.json"}
    assert read_landing(spark, root, "2024-03-09").agg(F.count(F.lit(1))).first()[0] == sum(r.rows for r in first)


def test_a_range_without_records_is_landed_empty(spark, tmp_path):
    messages = [("m1", '{"start_page": 1, "end_page": 1}', T0, 1), ("m2", '{"start_page": 2, "end_page": 2}', T0, 1)]
    spark.createDataFrame([("d1", T0, messages)], INBOX_SCHEMA).write.parquet(f"{tmp_path}/range_inbox.parquet")
    log = pages(spark, [(1, 1, 200, '{"results": [{"id": 7, "title": "A"}]}'), (2, 1, 200, '{"results": []}')])
    log.write.parquet(f"{tmp_path}/api_pages.parquet")
    landed = extraction.land_json(spark, str(tmp_path), "2024-03-09", f"{tmp_path}/landing").collect()
    assert {(r.start_page, r.end_page): r.rows for r in landed} == {(1, 1): 1, (2, 2): 0}
