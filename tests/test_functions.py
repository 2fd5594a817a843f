"""Column expressions on small made-up rows, including awkward ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelake.functions import (
    bucket_index,
    bucket_start,
    decade,
    extract_year,
    is_json_object,
    landing_key,
    split_names,
    utc_month,
)


def test_extract_year(spark):
    titles = [
        ("Alpha (1995)", "1995"),
        ("Alpha (1995) (2001)", "1995"),
        ("X (a.k.a. Y) (1990)", "1990"),
        ("Series (2006-2007)", "1600"),
        ("Film 1999", "1600"),
        ("Film (99)", "1600"),
        ("  Padded (2004)  ", "2004"),
        ("Café (1987)", "1987"),
        ("Wide (１９９５)", "1600"),
        (None, None),
    ]
    df = spark.createDataFrame(titles, "title string, want string")
    got = df.select("want", extract_year("title").alias("got")).collect()
    assert all(r.got == r.want for r in got)


def test_split_names(spark):
    cases = [("Ann, Bob", ["Ann", "Bob"]), ("", [""]), ("Ann,Bob", ["Ann,Bob"]), ("Ann, Ann", ["Ann", "Ann"]),
             ("Ann, ", ["Ann", ""]), (None, None)]
    df = spark.createDataFrame(cases, "s string, want array<string>")
    assert all(r.got == r.want for r in df.select("want", split_names("s").alias("got")).collect())


def test_buckets_round_toward_minus_infinity(spark):
    big = 2**63 - 1
    df = spark.createDataFrame(
        [(1,), (999,), (1000,), (-1,), (2399,), (2400,), (None,), (2**62 + 7,), (big,), (-(2**62) - 1,)], "i bigint"
    )
    got = df.select("i", bucket_start("i").alias("s"), bucket_index("i").alias("x")).collect()
    expect = {1: (0, 0), 999: (0, 0), 1000: (1000, 0), -1: (-1000, -1), 2399: (2000, 0), 2400: (2000, 1),
              None: (None, None)}
    for i in (2**62 + 7, big, -(2**62) - 1):
        expect[i] = (i // 1000 * 1000, i // 2400)
    assert {r.i: (r.s, r.x) for r in got} == expect


def test_decade(spark):
    df = spark.createDataFrame([("1995",), ("1600",), (None,), ("2000",), ("0042",)], "y string")
    assert [r.d for r in df.select(decade("y").alias("d")).collect()] == [1990, 1600, None, 2000, 40]


def test_json_object_check(spark):
    bodies = [('{"a": 1}', True), ('{"a": 1} x', False), ("[1, 2]", False), ('{"a": [1,', False),
              ('{"a": 1}}', False), ('{"a": 1} {"b": 2}', False), ('{"a": 1} x}', False),
              ("", False), (None, False), ('  {"results": []}\n', True)]
    df = spark.createDataFrame(bodies, "b string, want boolean")
    assert all(r.got == r.want for r in df.select("want", is_json_object("b").alias("got")).collect())


def test_landing_key_and_month(spark):
    df = spark.createDataFrame([("2024-03-09", 1, 100)], "d string, s bigint, e bigint")
    key = df.select(landing_key(F.col("d").cast("date"), "s", "e")).first()[0]
    assert key == "tmdb/movies/2024/03/09/filmes_1_100.json"
    ts = spark.sql("SELECT TIMESTAMP '2020-01-31 23:30:00' AS t")
    assert ts.select(utc_month("t")).first()[0] == "2020-01"
