"""Year extraction and name splitting agree with plain Python on random text (made up)."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelake.functions import extract_year, split_names

PIECES = st.sampled_from(["(", ")", "1995", "2001", "19", "(1990-1994)", " ", "Café", "a.k.a.", ", ", ",", "١٩٩٥", "x"])
TEXTS = st.one_of(st.none(), st.lists(PIECES, max_size=8).map("".join))
PROPERTY = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_year(title):
    if title is None:
        return None
    found = re.search(r"\(([0-9]{4})\)", title, flags=re.ASCII)
    return found.group(1) if found else "1600"


def python_split(text):
    return None if text is None else text.split(", ")


@PROPERTY
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_year_and_names_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(extract_year("t").alias("y"), split_names("t").alias("n")).collect()
    assert [r.y for r in got] == [python_year(t) for t in texts]
    assert [r.n for r in got] == [python_split(t) for t in texts]
