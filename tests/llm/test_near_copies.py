"""Classes of near copies against a comparison of all pairs."""

import random

from cinelake.llm.near_copies import alignment, labelled_windows, near_copy_classes, without_near_copies
from tests.llm.conftest import COLUMNS, prose


def shingles(text):
    words = text.split()
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def edited(text, edits, seed):
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**9)}"
    return " ".join(words)


def test_classes_equal_a_comparison_of_all_pairs(spark):
    passage = prose(60, 5)
    texts = [prose(300, n) for n in range(40)] + [f"{passage} {prose(60, n)}" for n in range(100, 160)]
    texts += [edited(texts[n % 20], n % 5, n) for n in range(80)]
    chain = [prose(300, 777)]
    for n in range(6):
        chain.append(edited(chain[-1], 4, n))
    texts += chain + texts[:3]
    found = {r.doc_id: r.class_id for r in near_copy_classes(spark.createDataFrame([(n, t, "en", "s", 1) for n, t in enumerate(texts)], COLUMNS)).collect()}
    label, sets = list(range(len(texts))), [shingles(t) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert [found[n] for n in range(len(texts))] == label


def test_copies_behind_longer_variants_stay_together(spark):
    text = prose(300, 9)
    # The variants have smaller numbers and lead, but are too long to be copies of anything.
    texts = [f"{edited(text, 2, n)} {prose(150, 900 + n)}" for n in range(20)]
    texts += [edited(text, 3, 50 + n) for n in range(200)]
    rows = [(n, t, "en", "s", 1) for n, t in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_copy_classes(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert [found[n] for n in range(220)] == [*range(20)] + [20] * 200


def test_copies_with_few_common_windows_are_linked(spark):
    """Every sixth word differs, so five of six words agree but only one window in six."""
    texts = [prose(240, n) for n in range(2000, 2012)]
    texts += [" ".join(f"new{n}x{k}" if k % 6 == 5 else w for k, w in enumerate(t.split())) for n, t in enumerate(texts)]
    rows = [(n, t, "en", "s", 1) for n, t in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_copy_classes(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert [found[n] for n in range(24)] == [*range(12)] * 2


def test_no_link_is_lost(spark):
    """Classes equal those of the alignment of all pairs: edits of any rate, common passages, repeats and short texts."""
    pick, passage = random.Random(4), prose(80, 3000)
    texts = [prose(pick.choice([6, 20, 90, 200]), 3001 + n) for n in range(30)]
    texts += [f"{passage} {prose(pick.randrange(5, 60), 3100 + n)}" for n in range(40)]
    texts += [" ".join([prose(9, 3200 + n % 3)] * pick.randrange(1, 9)) for n in range(20)]
    for n in range(110):
        text = pick.choice(texts)
        words = edited(text, int(len(text.split()) * pick.choice([0, 0.01, 0.03, 0.05, 0.1])), n).split()
        at = pick.randrange(len(words))
        texts.append(" ".join(words[:at] + prose(pick.choice([1, 3, 20]), 3300 + n).split() + words[at:]))
    rows = [(n, t, "en", "s", 1) for n, t in enumerate(texts)]
    found = {r.doc_id: r.class_id for r in near_copy_classes(spark.createDataFrame(rows, COLUMNS)).collect()}
    label, parsed = list(range(len(texts))), [labelled_windows(t) for t in texts]
    for a in range(len(texts)):
        for b in range(a):
            if label[a] != label[b] and alignment(parsed[a], parsed[b]) >= 0.8:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert [found[n] for n in range(len(texts))] == label


def test_alignment_needs_the_same_order():
    first, second = prose(200, 1), prose(200, 2)
    compare = lambda a, b: alignment(labelled_windows(a), labelled_windows(b))
    assert compare(f"{first} {second}", f"{first} {second}") == 1
    assert compare(f"{first} {second}", f"{second} {first}") < 0.6
    assert compare("a b c", "a b d") == 0 and compare(None, " \n") == 1


def test_odd_rows(odd_rows, no_rows):
    assert near_copy_classes(odd_rows).count() == odd_rows.count()
    kept = without_near_copies(odd_rows)
    assert kept.columns == odd_rows.columns
    # Five rows repeat a text or have no words either; null, empty and blank texts are one class.
    assert kept.count() == odd_rows.count() - 5
    assert without_near_copies(no_rows).count() == 0
