"""Golden results on a hand-built fixture of edge cases, worked out by hand.

The rows are made up for the test: two copies of one metadata row, a name credited
twice, a title with two years, a title with a year range, a null title, an empty
cast, a comma without a space, a rating of exactly 3, null ratings, reviews with
empty and null texts, two tag ids sharing one text, a link to an unknown tag.
"""

from __future__ import annotations

import os

import pytest

from cinelake.plans import gold

METADATA = [
    (1, "Alpha (1995)", "Dee", "Ann, Bob"),
    (1, "Alpha (1995)", "Dee", "Ann, Bob"),
    (2, "Beta (1995)", "Dee, Eve", "Ann, Ann"),
    (3, "Gamma (1995) (2001)", "Ann", ""),
    (4, "Kappa (1995)", None, "Bob,Cy"),
    (5, "Omega (1995)", "Dee", None),
    (6, "Series (2006-2007)", "Eve", "Bob"),
    (7, None, "Eve", "Bob"),
    (8, "Unrated (2001)", "Dee", "Ann"),
]
RATINGS = [
    (1, 1, 5.0), (1, 1, 5.0), (1, 2, 4.0), (1, 3, 3.5), (1, 4, 3.0), (1, 5, 1.0),
    (2, 1, 3.0), (2, 2, 3.0), (2, 3, 3.0), (2, 4, 2.0), (2, 5, 4.0), (2, 6, None),
    (3, 1, 4.0), (3, 2, 4.0), (3, 3, 4.0), (3, 4, 4.0), (3, 5, None),
    (4, 1, 1.0), (5, 1, None), (6, 1, 5.0), (7, 1, 1.0),
    (2400, 1, 4.0), (2400, 2, 4.0), (2400, 3, 4.0), (2400, 4, 4.0), (2400, 5, 4.0),
]
REVIEWS = [(1, "good"), (1, "good"), (1, "bad"), (1, ""), (1, None), (999, "x"), (1000, "x"), (-1, "x"), (None, "x")]
TAGS = [(10, "funny"), (10, "funny"), (11, "funny"), (20, "dark")]
TAG_COUNT = [(1, 10, 1), (1, 10, 2), (2, 10, 1), (3, 10, 1), (4, 11, 1), (5, 10, 1),
             (1, 20, 1), (2, 20, 1), (3, 20, 1), (4, 20, 1), (1, 99, 1)]


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    frames = {
        "raw_metadata": (
            [m + (None,) for m in METADATA],
            "item_id bigint, title string, directedBy string, starring string, dateAdded string",
        ),
        "raw_ratings": (
            [(i, u, r, None) for i, u, r in RATINGS],
            "item_id bigint, user_id bigint, rating double, rated_at timestamp",
        ),
        "raw_reviews": (REVIEWS, "item_id bigint, txt string"),
        "raw_tags": (TAGS, "tag_id bigint, tag string"),
        "raw_tag_count": (TAG_COUNT, "item_id bigint, tag_id bigint, num bigint"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_movie_analytics(spark, edge):
    assert rows(gold.movie_analytics(spark, edge)) == [
        (1, "Alpha (1995)", 0.2, 3.3, 3),
        (2, "Beta (1995)", -0.6, 3.0, 0),
    ]


def test_tag_ratings_over_years(spark, edge):
    assert rows(gold.tag_ratings_over_years(spark, edge)) == [("funny", "1995", 3.25, 5)]


def test_popular_people_by_decade(spark, edge):
    assert rows(gold.popular_people_by_decade(spark, edge)) == sorted(
        [
            ("Actor", "Ann", 1990, 2, 3.1),
            ("Actor", "Bob", 1990, 1, 3.3),
            ("Actor", "", 1990, 1, 4.0),
            ("Actor", "Bob,Cy", 1990, 1, 1.0),
            ("Actor", "Bob", 1600, 1, 5.0),
            ("Actor", "Bob", None, 1, 1.0),
            ("Director", "Dee", 1990, 3, 3.15),
            ("Director", "Eve", 1990, 1, 3.0),
            ("Director", "Ann", 1990, 1, 4.0),
            ("Director", "Eve", 1600, 1, 5.0),
            ("Director", "Eve", None, 1, 1.0),
        ],
        key=repr,
    )
