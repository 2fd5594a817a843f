"""Property tests on random small catalogues (rows generated by Hypothesis, made up).

* the gold analyses, built on per-movie rating totals, equal a plain join of every
  link or credit with every rating, computed here in Python;
* delivering every raw row twice changes no gold table;
* the net positive share stays within -1 and 1.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from cinelake.operators import analytics, cleaning

ITEMS = st.integers(min_value=1, max_value=6)
RATING = st.one_of(st.none(), st.integers(min_value=1, max_value=10).map(lambda x: x / 2))
NAMES = st.sampled_from(["Ann", "Bob", "", "Cy, Dee", "Ann, Ann"])
TITLES = st.sampled_from(["A (1995)", "B (2001)", "C", None, "D (1990-1994)"])

catalogues = st.fixed_dictionaries(
    {
        "metadata": st.lists(st.tuples(ITEMS, TITLES, st.one_of(st.none(), NAMES), st.one_of(st.none(), NAMES)), max_size=8),
        "ratings": st.lists(st.tuples(ITEMS, st.integers(min_value=1, max_value=4), RATING), max_size=25),
        "links": st.lists(st.tuples(ITEMS, st.integers(min_value=1, max_value=3), st.integers(1, 2)), max_size=12),
        "tags": st.lists(st.tuples(st.integers(min_value=1, max_value=3), st.sampled_from(["x", "y", None])), max_size=4),
    }
)

PROPERTY = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, c, copies=1):
    metadata = spark.createDataFrame(
        [(i, t, d, s, None) for i, t, d, s in c["metadata"]] * copies,
        "item_id bigint, title string, directedBy string, starring string, dateAdded string",
    )
    ratings = spark.createDataFrame(
        [(i, u, r, None) for i, u, r in c["ratings"]] * copies,
        "item_id bigint, user_id bigint, rating double, rated_at timestamp",
    )
    links = spark.createDataFrame(c["links"] * copies, "item_id bigint, tag_id bigint, num bigint")
    tags = spark.createDataFrame(c["tags"] * copies, "tag_id bigint, tag string")
    return (
        cleaning.clean_metadata(metadata),
        cleaning.clean_ratings(ratings),
        cleaning.clean_tag_count(links),
        cleaning.clean_tags(tags),
    )


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def _year(title):
    import re

    if title is None:
        return None
    found = re.search(r"\(([0-9]{4})\)", title)
    return found.group(1) if found else "1600"


@PROPERTY
@given(catalogues)
def test_tag_ratings_equal_the_plain_join(spark, c):
    metadata, ratings, links, tags = frames(spark, c)
    assert rows(analytics.tag_ratings_over_years(metadata, ratings, links, tags, minimum=1)) == plain_tag_ratings(c, 1)


def plain_tag_ratings(c, minimum):
    """Mean rating and movie count per (tag, year) over the plain join of distinct rows."""
    metadata = {(i, t, d, s) for i, t, d, s in c["metadata"]}
    ratings = {(i, u, r) for i, u, r in c["ratings"]}
    groups = defaultdict(lambda: [0.0, 0, set()])
    for item, tag_id, _ in set(c["links"]):
        for t_id, text in set(c["tags"]):
            if t_id != tag_id:
                continue
            for m_item, title, _, _ in metadata:
                if m_item != item:
                    continue
                for r_item, _, rating in ratings:
                    if r_item != item:
                        continue
                    g = groups[(text, _year(title))]
                    if rating is not None:
                        g[0] += rating
                        g[1] += 1
                    g[2].add(item)
    return sorted(
        (
            (k[0], k[1], round(s / n, 9) if n else None, len(items))
            for k, (s, n, items) in groups.items()
            if len(items) >= minimum
        ),
        key=repr,
    )


@PROPERTY
@given(catalogues)
def test_copies_change_nothing_and_share_is_bounded(spark, c):
    once = frames(spark, c)
    twice = frames(spark, c, copies=2)
    # the catalogue's titles stand in as review texts, so reviews are copied along with the rest
    for build in (
        lambda m, r, l, t: analytics.movie_analytics(m, r, m.select("item_id", F.col("title").alias("txt")), minimum=1),
        lambda m, r, l, t: analytics.tag_ratings_over_years(m, r, l, t, minimum=1),
        lambda m, r, l, t: analytics.popular_people_by_decade(m, r),
    ):
        assert rows(build(*once)) == rows(build(*twice))
    shares = [r.avg_discrepancy for r in analytics.discrepancy(once[1]).collect() if r.avg_discrepancy is not None]
    assert all(-1.0 <= s <= 1.0 for s in shares)
