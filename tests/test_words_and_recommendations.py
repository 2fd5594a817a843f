"""Distinctive words and recommended movies against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import regex
from cinelake.operators.review_words import distinctive_words


def test_distinctive_words_equal_plain_counts(spark):
    # Made-up reviews with mark-up, accents, repeated rows and nulls.
    pick = random.Random(4)
    words = ["The", "the", "été", "ete", "<br />", "br", "x1y", "naïve", "it's", "ÜBER", "Ω", "dull"]
    rows = [(pick.randint(1, 9), " ".join(pick.choices(words, k=pick.randint(0, 9)))) for _ in range(80)]
    rows += [(None, "unheard"), (3, None), (10, "12 !"), (11, "the"), *rows[:20]]
    uses = defaultdict(Counter)
    for item, text in set(rows):
        if item is not None and text is not None:
            uses[item].update(word.lower() for word in regex.findall(r"\p{L}+", text.replace("<br />", " ")))
    spread = Counter(word for found in uses.values() for word in found)
    movies = sum(1 for found in uses.values() if found)
    wanted = {}
    for item, found in uses.items():
        weights = {word: n * math.log(movies / spread[word]) for word, n in found.items()}
        best = sorted((word for word in weights if weights[word] > 0), key=lambda w: (-round(weights[w], 9), w))
        wanted |= {(item, rank): (word, found[word], spread[word]) for rank, word in enumerate(best[:4], 1)}
    found = distinctive_words(spark.createDataFrame(rows, "item_id bigint, txt string"), 4).collect()
    assert {(r.item_id, r.rank): (r.word, r.uses, r.movies) for r in found} == wanted
