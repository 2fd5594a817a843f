"""Language identification for texts that may mix languages.

Each language has a model of letter trigrams, and every word gets a likelihood under
each.  A text is taken as a mixture: expectation-maximisation estimates how many of its
words each language explains.  Languages join the set of a text one by one while that
raises the likelihood by more than ``penalty`` times the logarithm of the word count.
The largest share of the final set is the prediction, and that share its score.

The models are fitted on a bounded sample: about ``sample`` labelled documents of each
language, chosen by a hash of their number.  Every document is identified.

A text that is null or has no letter is ``und`` with score 0, and so is every text when
no document is labelled.  Documents with a null language are never learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.texts import map_batches, text_column

UNDETERMINED = "und"
#: Labelled documents of each language that the models are fitted on, at most about so many.
SAMPLE = 4_000
#: Hashed trigrams per language.
TABLE = 1 << 16
SMOOTHING = 0.5
PENALTY = 3.0
ROUNDS = 12


def _letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram that ends at each letter, and where each word starts among them."""
    points = np.frombuffer((" " + text.lower()).encode("utf-32-le", "replace"), "<u4")
    kinds, places = np.unique(points, return_inverse=True)
    is_letter = np.array([chr(k).isalpha() for k in kinds], bool)[places]
    points = np.where(is_letter, points, 32).astype(np.uint32)
    at = np.flatnonzero(is_letter)
    before = np.where(is_letter[at - 1], points[at - 2], 32) if len(at) else at
    mixed = points[at] * np.uint32(2654435761) ^ points[at - 1] * np.uint32(40503)
    mixed ^= before.astype(np.uint32) * np.uint32(69069)
    mixed ^= mixed >> np.uint32(15)
    return mixed % TABLE, np.flatnonzero(~is_letter[at - 1]) if len(at) else at


def count_trigrams(documents: DataFrame) -> DataFrame:
    """(lang, gram, n) of labelled texts; each task adds up its own texts first."""

    def count(batches: Iterator[list[list]]) -> Iterator[dict[str, list]]:
        tables: dict[str, np.ndarray] = {}
        for languages, texts in batches:
            for language, text in zip(languages, texts, strict=True):
                table = tables.setdefault(language, np.zeros(TABLE, np.int64))
                np.add.at(table, _letters(text)[0], 1)
        for language, table in tables.items():
            grams = np.flatnonzero(table)
            yield {"lang": [language] * len(grams), "gram": grams, "n": table[grams]}

    found = map_batches(documents, ["lang", "text"], "lang string, gram int, n long", count)
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_models(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """The languages and, per language, the log probability of each hashed trigram."""
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.empty((0, TABLE), np.float32)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))))
    chosen = F.abs(F.xxhash64("doc_id") % 1_000_000) < share[F.col("lang")] * 1_000_000
    counted = count_trigrams(labelled.filter(chosen)).toArrow().to_pydict()
    languages = sorted(sizes)
    table = np.full((len(languages), TABLE), SMOOTHING)
    rank = {language: n for n, language in enumerate(languages)}
    table[[rank[x] for x in counted["lang"]], counted["gram"]] += counted["n"]
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _shares(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Share of the words that each language explains, and the log likelihood of all words."""
    top = likelihood.max(1)
    relative = np.exp(likelihood - top[:, None])
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        weighed = relative * shares
        total = weighed.sum(1)
        shares = (weighed / total[:, None]).mean(0)
    return shares, float((top + np.log((relative * shares).sum(1))).sum())


def mixture(likelihood: np.ndarray, penalty: float = PENALTY) -> dict[int, float]:
    """The languages of a text with their shares, from the log likelihood of each word (rows) per language."""
    alone = likelihood.sum(0)
    chosen = [int(alone.argmax())]
    shares, reached = np.ones(1), float(alone.max())
    price = penalty * np.log(1 + len(likelihood))
    while len(chosen) < likelihood.shape[1]:
        best = np.maximum(likelihood, likelihood[:, chosen].max(1)[:, None]).sum(0)
        # No mixture explains a word better than its best language does.
        candidates = [n for n in np.argsort(-best) if n not in chosen and best[n] - reached > price]
        tried = [(*_shares(likelihood[:, [*chosen, n]]), int(n)) for n in candidates]
        if not tried or (found := max(tried, key=lambda t: t[1]))[1] - reached <= price:
            break
        shares, reached = found[:2]
        chosen.append(found[2])
    return dict(zip(chosen, map(float, shares), strict=True))


def identify(languages: list[str], models: np.ndarray, penalty: float = PENALTY) -> Column:
    """Struct for the column ``text``: ``lang_pred``, ``score`` and ``shares``, the share of each language."""
    table = np.ascontiguousarray(models.T)

    def predict(text: str) -> tuple[str, float, list[tuple[str, float]]]:
        grams, starts = _letters(text)
        if not len(grams) or not languages:
            return UNDETERMINED, 0.0, []
        found = mixture(np.add.reduceat(table[grams], starts), penalty)
        best = max(found, key=found.__getitem__)
        return languages[best], min(1.0, found[best]), [(languages[n], share) for n, share in found.items()]

    return text_column("lang_pred string, score double, shares map<string, double>", predict)


def held_out() -> Column:
    """Whether a document is kept from learning: a third of all, by the checksum of its number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the folder, learned from those that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(*fit_models(documents.filter(~held_out())))
    return documents.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
