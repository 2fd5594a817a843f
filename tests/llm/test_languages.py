"""Language identification: accuracy on texts it has not seen, mixtures and odd rows."""

from cinelake.llm.languages import UNDETERMINED, fit_models, identify
from tests.llm.conftest import COLUMNS, prose


def test_unseen_texts_and_mixtures(spark):
    rows = [(n, prose(60, n, lang), lang, "s", 1) for n in range(60) for lang in ("en", "de", "fr")]
    models = fit_models(spark.createDataFrame(rows, COLUMNS))
    new = [(n, prose(60, n, lang), lang, "s", 1) for n in range(900, 930) for lang in ("en", "de", "fr")]
    new.append((1, f"{prose(60, 7, 'fr')} {prose(30, 8, 'de')}", "mixed", "s", 1))
    found = spark.createDataFrame(new, COLUMNS).select("lang", identify(*models).alias("f")).collect()
    assert sum(r.lang == r.f.lang_pred for r in found) >= 88
    shares = found[-1].f.shares
    assert set(shares) == {"fr", "de"} and 0.5 < shares["fr"] < 0.8


def test_odd_rows(odd_rows, no_rows):
    found = odd_rows.select("text", identify(*fit_models(odd_rows)).alias("f"))
    without = found.filter("text IS NULL OR trim(text) = ''").select("f.lang_pred", "f.score").distinct().collect()
    assert [tuple(r) for r in without] == [(UNDETERMINED, 0.0)]
    assert found.filter("f.score < 0 OR f.score > 1").count() == 0
    unlearned = odd_rows.select(identify(*fit_models(no_rows)).alias("f")).select("f.lang_pred").distinct().collect()
    assert [r.lang_pred for r in unlearned] == [UNDETERMINED]
