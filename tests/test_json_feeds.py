"""JSON feeds loaded as streams and in batches; all lines are made up for the tests."""

from __future__ import annotations

import json

import pytest
from cinelake.sources.feeds import CATALOGUE_FEEDS, FLAT_OBJECT, parsed_lines
from cinelake.sources.tables import SILVER_TAGS

GOOD = [json.dumps({"tag_id": n, "tag": f"t{n % 3}"}) for n in range(6)]
#: Cut, followed by more text, no object, a wrong type, and a cut line that comes twice.
BAD = ['{"tag_id": 1, "tag": "t', f"{GOOD[0]} x}}", "[1]", '{"tag_id": "one", "tag": "a"}', '{"ta', '{"ta']


#: Ratings that are whole, and lines that only look so to a lenient parser.
WHOLE = ["{}", "{ }", ' {"item_id": 1}', '\t{"item_id": 1} ', '{"rating": "NaN"}', '{"item_id": null, "note": "}{"}', "{'item_id': 2}", '{"note": {"a": [1]}}']
NOT_WHOLE = [
    '{"rating": NaN}', '{"rating": -Infinity}', '{"item_id": 1}{"item_id": 2}', '{"item_id": 1}, {"item_id": 2}', '{"item_id": 1} x', '{"item_id": 1}\u2028',
    '{"item_id": 1, "user_id": "x"}', '{"item_id": 1, }', '{"item_id": 01}', '{item_id: 1}', '{"item_id": 1', '{"note": "a}', '[{"item_id": 1}]', "null", "}",
]


def deliver(folder, number: int, lines: list[str]) -> None:
    for name in CATALOGUE_FEEDS:
        (folder / f"{name}-{number}.json").write_text("\n".join(lines if name == "raw_tags" else []) + "\n", encoding="utf-8")


def test_only_whole_objects_give_rows(spark):
    lines = spark.createDataFrame([(line,) for line in [*WHOLE, *NOT_WHOLE, "", "  ", None]], "value string")
    told = parsed_lines(lines, "raw_ratings").collect()
    assert [found.value for found in told if found.row] == WHOLE
    assert [found.value for found in told if not found.row] == NOT_WHOLE


def test_a_flat_line_is_parsed_once(spark):
    lines = spark.createDataFrame([(line,) for line in GOOD], "value string")
    plan = parsed_lines(lines, "raw_tags")._jdf.queryExecution().executedPlan().toString()
    # The other checks, which parse the text again, follow an "or".
    assert plan.index("RLIKE(value#") < plan.index("OR coalesce(") < plan.index("jsonObjectKeys") and FLAT_OBJECT in plan
    assert all(lines.select(lines.value.rlike(FLAT_OBJECT)).toPandas().iloc[:, 0])
