"""Vector clusters against plain loops, and whole documents packed and read back."""

import os
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinelake.llm import centroids, full_bins
from tests.llm.conftest import prose


def clusters_by_loops(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict[int, tuple]:
    drawn = sorted(vectors, key=lambda n: sha256(f"2:{n}".encode()).hexdigest())[:clusters]
    middles = [vectors[n] for n in drawn]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for turn in range(rounds + 1):
        nearest = {n: min((apart(v, middle), number) for number, middle in enumerate(middles)) for n, v in vectors.items()}
        members = defaultdict(list)
        for n, (_, number) in nearest.items():
            members[number].append(vectors[n])
        if turn < rounds:
            for number, own in members.items():
                middles[number] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    sums = Counter()
    for distance, number in nearest.values():
        sums[number] += distance
    digest = lambda number: sha256(",".join(map(str, middles[number])).encode()).hexdigest()
    return {n: (number, d, sums[number], sums.total(), digest(number)) for n, (d, number) in nearest.items()}


def test_clusters_equal_plain_loops(spark):
    pick = np.random.default_rng(5)
    vectors = {n: row.tolist() for n, row in enumerate(pick.integers(-3, 4, (300, 4)) * pick.integers(1, 40, (300, 1)))}
    vectors |= {n: vectors[7] for n in range(300, 420)}  # a hot vector
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<int>").repartition(5)
    for clusters in (1, 12, 500):
        found = {row[0]: tuple(row[1:]) for row in centroids.cluster_vectors(frame, clusters, 3).collect()}
        assert found == clusters_by_loops(vectors, clusters, 3)
    assert centroids.cluster_vectors(frame.limit(0)).count() == 0


def test_only_whole_finite_vectors_are_scaled(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]), (6, [1.0, float("-inf")])]
    rows += [(7, [1e300, -1e300]), (None, [0.0, 0.25]), (1, [0.5, -0.001]), (8, [])]
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, cluster string")
    found = centroids.integer_vectors(frame, width=2)
    whole = [(1, [128, -1]), (7, [centroids.REACH, -centroids.REACH]), (None, [0, 64]), (1, [128, -1])]
    assert [tuple(row) for row in found.collect()] == whole
    assert centroids.cluster_vectors(found).count() == 4


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=8), st.integers(0, 60))
def test_fullest_combination_equals_all_sums(available, room):
    sums = {0}
    for length, times in available.items():
        sums = {total + length * n for total in sums for n in range(times + 1)}
    chosen = full_bins.fullest(available, room)
    assert all(times <= available[length] for length, times in chosen.items())
    assert sum(length * times for length, times in chosen.items()) == max(total for total in sums if total <= room)


@settings(deadline=None, max_examples=100)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 1000), max_size=15))
def test_combinations_use_up_every_length(histogram):
    used = Counter()
    for chosen, sequences in full_bins.combinations(histogram, 40):
        assert sum(length * times for length, times in chosen.items()) <= 40
        used.update({length: times * sequences for length, times in chosen.items()})
    assert used == histogram


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], full_bins.TOKENIZER_FILE)


def test_sequences_give_back_every_document(spark, odd_rows, no_rows, tokenizer):
    # Made up: spaces of several kinds, a combining accent after a space, and the text of a special token.
    texts = ["A b\tc\n\nd", " ́x  y z", "it's <|endoftext|> IT'S", "x\x1cy\x85z", "İI ΑΣ", "a" * 5000, "Ünï,. Don't. straße, É. 12. </w> a\0b a</w>"]
    texts += [prose(n * 7, n) for n in range(60)]
    more = spark.createDataFrame([(1000 + n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    documents = odd_rows.select("doc_id", "text", "score").unionByName(more, allowMissingColumns=True)
    capacity, packed = 256, defaultdict(list)
    pieces = full_bins.pack_whole(documents, tokenizer, capacity).collect()
    own = Tokenizer.from_file(tokenizer)
    own.encode_special_tokens = True
    wanted = Counter()
    for row in documents.collect():
        ids = np.array([*own.encode(row.text or "", add_special_tokens=False).ids, full_bins.END], "<u4")
        for start in range(0, len(ids), capacity):
            part = ids[start : start + capacity]
            wanted[row.doc_id, start // capacity, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in pieces) == wanted
    for piece in pieces:
        packed[piece.sequence_id].append((piece.offset, piece.length))
    for held in packed.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(packed) * capacity <= 1.02 * sum(piece.length for piece in pieces)
    assert full_bins.pack_whole(no_rows, tokenizer).count() == 0
