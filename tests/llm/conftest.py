"""Rows shared by the tests of the text operators; all texts are made up."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the ing tion er and st", "de": "sch ung der ein lich keit", "fr": "eau que ment oi les aux"}


def prose(words: int, seed: int, lang: str = "en") -> str:
    """Invented words of one language's syllables; the same seed gives the same text."""
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang].split(), k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Nulls in every column, empty, blank, short and very long texts, repeated rows and clashing columns."""
    rows = [(n, prose(120, n, lang), lang, "s", 1) for n, lang in enumerate(["en", "de", "fr"] * 8)]
    rows += [(100, None, "en", None, None), (101, "", None, "s", 0), (102, " \n\t ", "en", "s", 4), (103, "Hm.", None, "s", 3)]
    rows += [(104, prose(20_000, 104), "en", "s", 1), (105, "漢字 пример 😀", None, "s", 1), (None, prose(90, 105), None, None, None)]
    rows += [rows[0], rows[0], (None, rows[1][1], None, None, None)]
    frame = spark.createDataFrame(rows, COLUMNS)
    return frame.selectExpr("*", "1 AS quality", "2 AS label", "3 AS score", "'x' AS text_id", "'y' AS row_key").repartition(3)


@pytest.fixture(scope="session")
def no_rows(spark):
    return spark.createDataFrame([], COLUMNS)
