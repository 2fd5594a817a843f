"""Phrase collocations against counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cinelake.llm import collocations


def by_counting(rows: list[tuple[str | None, str | None]], minimum: int, reported: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, times in counts.items():
        often = {phrase: a for phrase, a in times.items() if len(phrase) > 1 and a >= minimum}
        parts = {
            phrase[i : i + k]
            for phrase, a in often.items()
            for k in range(2, len(phrase))
            for i in range(len(phrase) - k + 1)
            if 100 * a >= 80 * times[phrase[i : i + k]]
        }
        judged = []
        for phrase, a in often.items():
            cuts = [(2_000_000 * a // (times[phrase[:k]] + times[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            if phrase not in parts:
                judged.append((-score, -a, " ".join(phrase).encode(), times[phrase[:k]], times[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(judged)[:reported], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.mark.parametrize(("words", "common"), [(1 << 20, 0.001), (300, 0.2)])
def test_collocations_equal_counts_of_every_phrase(spark, monkeypatch, words, common):
    monkeypatch.setattr(collocations, "WORDS", words)
    monkeypatch.setattr(collocations, "COMMON", common)
    pick = random.Random(3)
    vocabulary = ["the", "The", "of", "new", "york", "city", "é", "É", "a b", "x\x1c", "#1"]
    rows = []
    for n in range(250):
        said = pick.choices([*vocabulary, "New York City", "in spite of it"], k=pick.randint(0, 60))
        rows.append(("".join(word + pick.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for word in said), pick.choice(["en", "fr", None])))
    rows += [(None, "en"), ("", None), (" .. ", "de"), ("one two three four five " * 3000, "en"), *rows[:40]]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, phrase string").repartition(4)
    for minimum, reported in ((5, 2000), (12, 7)):
        found = collocations.find_collocations(frame, minimum, reported).collect()
        assert sorted(tuple(row) for row in found) == by_counting(rows, minimum, reported)
    assert collocations.find_collocations(frame.limit(0)).count() == 0
