"""Web archives as an exact round trip, address verdicts, and nearest vectors against all products."""

import io
import itertools
import math
import random
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cinelake.llm import nearest, url_filters, warc


def test_archives_give_back_every_page(spark, scratch):
    same = "<p>" + "same " * 40
    rows = [(5, "http://a/", same), (3, "http://b/\n", same), (9, None, same), (1, "http://c/", "tiny"), (2, "http://d/", "tiny")]
    rows += [(4, "http://e/", None), (6, "http://f/", "\r\n\r\nWARC/1.1 é" * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, scratch), scratch).collect()}
    assert {n: r.refers_to for n, r in found.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 4: None, 6: None}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), sha256(payload).hexdigest())
    none = pages.limit(0)
    assert warc.read_archives(warc.write_archives(none, scratch), scratch).count() == 0


def test_damaged_archives_are_refused():
    good = warc._record(1, "http://a/", b"content", sha256(b"content").hexdigest(), None)
    assert len(list(warc.read_records(io.BytesIO(good * 3)))) == 3
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(good[:-20])))
    packer = zlib.compressobj(wbits=31)
    changed = packer.compress(zlib.decompress(good, 31).replace(b"content", b"Content")) + packer.flush()
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(changed)))


def test_rules_and_templates(spark):
    rows = [(None, True), ("no scheme", None), ("https://Www.Example.com/en/1?x#y", None), ("http://a.example.com/en/", None)]
    rows += [("http://example.com", None), ("http://x.net/es/a", None), ("http://notexample.net/eso", None), ("http://É.org?q", None)]
    rows += [(f"http://h.org/spam/{n}", n % 50 == 0) for n in range(200)] + [(f"http://h.org/news/{n}", True) for n in range(200)]
    pages = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "page_id long, url string, good boolean")
    found = {r.page_id: r for r in url_filters.judge_urls(pages).collect()}
    assert [tuple(found[n])[1:5] for n in range(8)] == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("a.example.com", "/en/", "example.com/en/", "block"),
        ("example.com", "", None, "allow"),
        ("x.net", "/es/a", "net/es/", "block"),
        ("notexample.net", "/eso", None, "allow"),
        ("É.org", "", None, "allow"),
    ]
    assert {found[n].verdict for n in range(8, 208)} == {"block"} and {found[n].template for n in range(8, 208)} == {"h.org/spam/*"}
    assert {found[n].verdict for n in range(208, 408)} == {"allow"}
    assert url_filters.judge_urls(pages.limit(0)).count() == 0


def _plain_templates(rows, prefix="h.org", level=0):
    """Templates of (segments, good) rows by the same rules, one parent after the other."""
    ended = {n: prefix for n, (segments, _) in rows.items() if len(segments) <= level}
    going = {n: row for n, row in rows.items() if n not in ended}
    labels = [good for _, good in going.values() if good is not None]
    if len(going) < url_filters.SUPPORT or not 0 < sum(labels) < len(labels):
        return ended | dict.fromkeys(going, f"{prefix}/**")
    share, apart = sum(labels) / len(labels), []
    for segment in sorted({segments[level] for segments, _ in going.values()}):
        own = [good for segments, good in going.values() if segments[level] == segment]
        known = [good for good in own if good is not None]
        if len(own) >= url_filters.SUPPORT and known:
            error = math.sqrt(share * (1 - share) / len(known))
            if abs(sum(known) / len(known) - share) > url_filters.DIFFERENCE * error:
                apart.append((math.floor(url_filters.STEPS * sum(known) / len(known)), segment, len(known), sum(known)))
    groups, before = [], None
    for _, same in itertools.groupby(sorted(apart), key=lambda row: row[0]):
        same = list(same)
        n, good = sum(row[2] for row in same), sum(row[3] for row in same)
        if before:
            both = (good + before[1]) / (n + before[0])
            error = math.sqrt(both * (1 - both) * (1 / n + 1 / before[0]))
        if not before or abs(good / n - before[1] / before[0]) > url_filters.DIFFERENCE * error:
            groups.append([])
        groups[-1] += [row[1] for row in same]
        before = n, good
    names = {s: min(group) if len(group) == 1 else f"{{{min(group)}+{len(group) - 1}}}" for group in groups for s in group}
    branches = defaultdict(dict)
    for n, row in going.items():
        branches[names.get(row[0][level], "*")][n] = row
    return ended | {n: t for name, part in branches.items() for n, t in _plain_templates(part, f"{prefix}/{name}", level + 1).items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_templates_equal_plain_ones_on_random_trees(spark, seed):
    pick = random.Random(seed)
    rows = {}
    for n in range(3000):
        segments = [pick.choice("abcd") for _ in range(pick.randint(0, 5))] + [str(n)] * pick.randint(0, 1)
        # How good a page is depends on its first and on its fourth segment.
        chance = 0.9 - 0.5 * (segments[:1] in (["a"], ["b"])) - 0.4 * (segments[3:4] == ["c"])
        rows[n] = segments, None if pick.random() < 0.2 else pick.random() < chance
    frame = spark.createDataFrame([(n, f"http://h.org/{'/'.join(s)}", g) for n, (s, g) in rows.items()], "page_id long, url string, good boolean")
    found = {r.page_id: r for r in url_filters.judge_urls(frame, rules={}).collect()}
    wanted = _plain_templates(rows)
    assert {n: r.template for n, r in found.items()} == wanted
    assert any("{" in template for template in wanted.values())
    labels = [good for _, good in rows.values() if good is not None]
    known = defaultdict(list)
    for n, (_, good) in rows.items():
        known[wanted[n]] += [] if good is None else [good]
    for n, r in found.items():
        own = known[wanted[n]]
        purity = (sum(own) + url_filters.PRIOR * sum(labels) / len(labels)) / (len(own) + url_filters.PRIOR)
        assert r.purity == pytest.approx(purity) and r.verdict == ("block" if purity < url_filters.PURITY else "allow")


def test_a_bad_section_deep_below_a_good_neighbour_is_blocked(spark):
    rows = [(n, f"http://h.org/a/b/c/{'bad' if n % 2 else 'good'}/{n}", n % 2 == 0) for n in range(1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, good boolean")
    assert all((r.verdict == "block") == (r.page_id % 2 == 1) for r in url_filters.judge_urls(pages).collect())


def test_nearest_vectors_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES", 300)
    pick = np.random.default_rng(2)
    vectors = pick.integers(-900, 900, (1000, 12))
    vectors[200:500] = vectors[7]  # a hot vector: many equal scores
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = nearest.top_k(frame.filter("vec_id % 100 = 0"), frame).orderBy("query_id", "rank").collect()
    wanted = []
    for query in range(0, 1000, 100):
        scores = vectors @ vectors[query]
        best = [n for n in np.lexsort((np.arange(1000), -scores)) if n != query][:10]
        wanted += [(query, rank, n, scores[n]) for rank, n in enumerate(best, 1)]
    assert [tuple(r) for r in found] == wanted
    assert nearest.top_k(frame.limit(0), frame.limit(0)).count() == 0
