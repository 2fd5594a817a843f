"""Physical plans keep the properties the jobs rely on at scale.

* silver and gold plans run entirely in the JVM (no Python evaluation);
* ratings are aggregated per movie below every join of the tag and people analyses;
* the people analysis scans the metadata once for both credit lists;
* filters and column selections reach the Parquet scans.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cinelake.operators import extraction as X
from cinelake.operators import sketches
from cinelake.plans import common, gold
from tests.conftest import data_dir

PYTHON_NODES = ("EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")


def formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def tree(df) -> list[str]:
    text = formatted(df)
    return text.split("\n\n")[0].splitlines()[1:]


def ancestors(lines: list[str], index: int) -> list[str]:
    """Node lines (name and number) from the line at ``index`` up to the root of the printed tree."""

    def depth(line: str) -> int:
        return re.search(r"[A-Za-z]", line).start()

    names, current = [], index
    while current is not None:
        line = lines[current]
        names.append(line[depth(line):].strip())
        parent = None
        for j in range(current - 1, -1, -1):
            if depth(lines[j]) < depth(line):
                parent = j
                break
        current = parent
    return names


@pytest.fixture(scope="module")
def silver(spark):
    return common.silver_frames(spark, data_dir("sf0.01"))


@pytest.mark.parametrize(
    "build",
    [gold.movie_analytics_frame, gold.tag_ratings_over_years_frame, gold.popular_people_by_decade_frame],
    ids=["movie_analytics", "tag_ratings_over_years", "popular_people_by_decade"],
)
def test_gold_plans_stay_in_the_jvm(silver, build):
    text = formatted(build(silver))
    assert not any(node in text for node in PYTHON_NODES)


def test_silver_plans_stay_in_the_jvm(silver):
    for df in (silver.metadata, silver.reviews, silver.ratings, silver.tag_count, silver.tags):
        assert not any(node in formatted(df) for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "build", [gold.tag_ratings_over_years_frame, gold.popular_people_by_decade_frame], ids=["tags", "people"]
)
def test_ratings_are_aggregated_below_every_join(silver, build):
    lines = tree(build(silver))
    scans = [i for i, line in enumerate(lines) if "Scan parquet" in line]
    ratings_scans = [i for i in scans if "raw_ratings" in formatted_scan_location(build(silver), lines[i])]
    assert ratings_scans
    text = formatted(build(silver))
    for index in ratings_scans:
        path = ancestors(lines, index)
        first_join = next(k for k, name in enumerate(path) if "Join" in name)
        per_movie = [
            name
            for name in path[1:first_join]
            if name.startswith("HashAggregate") and _keys_of(text, name) == ["item_id"] and "sum(rating" in _details(text, name)
        ]
        assert per_movie, path[: first_join + 1]


def _details(text: str, node: str) -> str:
    number = re.search(r"\((\d+)\)", node).group(1)
    return text.split(f"\n({number}) ")[1].split("\n\n")[0]


def _keys_of(text: str, node: str) -> list[str]:
    found = re.search(r"Keys \[\d+\]: \[([^\]]*)\]", _details(text, node))
    return [k.split("#")[0].strip() for k in found.group(1).split(",")] if found else []


def formatted_scan_location(df, scan_line: str) -> str:
    number = re.search(r"\((\d+)\)", scan_line).group(1)
    details = formatted(df).split(f"({number}) Scan parquet")[1]
    return details.split("\n\n")[0]


def test_people_analysis_reads_metadata_once(silver):
    text = formatted(gold.popular_people_by_decade_frame(silver))
    assert len(re.findall(r"Location: .*raw_metadata\.parquet", text)) == 1


def test_filters_and_columns_reach_the_scan(spark):
    folder = data_dir("sf0.01")
    pages = common.raw(spark, folder, "api_pages")
    text = formatted(X.page_responses(pages))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,200)]" in text
    ratings = common.raw(spark, folder, "raw_ratings")
    text = formatted(sketches.approx_distinct_raters(ratings))
    assert "ReadSchema: struct<item_id:bigint,user_id:bigint>" in text
