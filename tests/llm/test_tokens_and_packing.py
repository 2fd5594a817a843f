"""Token ids against the reference encoders, and packing as an exact cover of all tokens."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cinelake.llm import packing, tokens
from tests.llm.conftest import prose

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_ranks(os.path.join(FOLDER, tokens.RANK_FILE))


def test_ids_and_round_trip(odd_rows, no_rows, ranks):
    tokenizer = tokens.build_tokenizer(ranks)
    own = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = tokens.encode(odd_rows, tokenizer)
    texts = sorted(r.text or "" for r in odd_rows.collect())
    assert sorted(r.ids for r in encoded.collect()) == sorted(map(own.encode_ordinary, texts))
    assert sorted(r.text for r in tokens.decode(encoded, tokenizer).collect()) == texts
    assert tokens.encode(no_rows, tokenizer).count() == 0


def test_places_point_at_the_characters_of_a_token(ranks):
    own = tokens.Pieces(tokens.build_tokenizer(ranks).to_str(), tokens.SPLIT_PATTERN)
    text, table = "naïve 😀 don't  stop", tokens.token_bytes(own.tokenizer)
    for rank, (start, end) in zip(own.ids(text), own.places(text), strict=True):
        assert table[rank] in text[start:end].encode()


def test_packing_places_every_token_once_without_padding(odd_rows, no_rows):
    path = os.path.join(FOLDER, packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = odd_rows.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END] for r in rows.collect()}
    pieces, windows = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(rows, path).collect():
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (len(part), part.tobytes(), len(ids[p.doc_id])) == (p.length, bytes(p.ids), p.doc_tokens)
        pieces[p.doc_id].append((p.start, p.length))
        windows[p.sequence_id].append((p.offset, p.length))
    for found, total in [(pieces[n], len(ids[n])) for n in ids] + [(w, None) for w in windows.values()]:
        at = 0
        for start, length in sorted(found):
            assert start == at
            at += length
        assert at == total if total else at <= packing.WINDOW and at & (at - 1) == 0
    assert packing.pack_documents(odd_rows, path).selectExpr("sum(length)").first()[0] > sum(map(len, ids.values()))
    assert packing.pack_documents(no_rows, path).count() == 0


def test_checksums_are_those_of_the_packed_ids(odd_rows, tmp_path, spark):
    odd_rows.write.parquet(f"{tmp_path}/documents.parquet")
    path = os.path.join(FOLDER, packing.TOKENIZER_FILE)
    place = lambda p: (p.doc_id or -1, p.start, p.length, p.doc_tokens)
    packed = packing.pack_documents(odd_rows, path).collect()
    reported = packing.packed_sequences(spark, str(tmp_path), FOLDER).collect()
    expected = sorted((*place(p), crc32(p.ids)) for p in packed)
    assert sorted((*place(p), p.ids_crc32) for p in reported) == expected


def test_a_window_is_filled_with_the_tail_most_like_its_seed():
    pick = np.random.default_rng(1)
    kinds = [pick.integers(k * 1000, k * 1000 + 300, 500).astype("<u4") for k in (1, 2, 1, 2)]
    first = next(packing.fill_windows(kinds))
    assert [n for n, _, _ in first][:2] == [0, 2]


def test_documents_that_resemble_each_other_meet_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 64)
    path = os.path.join(FOLDER, packing.TOKENIZER_FILE)
    rows = [(n, prose(100, n)) for n in range(3000)]
    # Made-up near copies: every tenth text again, with one word in twenty changed.
    changed = lambda text, n: " ".join(f"x{n}" if k % 20 == n % 20 else word for k, word in enumerate(text.split()))
    rows += [(n + 10_000, changed(text, n)) for n, text in rows[::10]]
    sequences = defaultdict(set)
    for piece in packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).collect():
        sequences[piece.doc_id].add(piece.sequence_id)
    together = sum(bool(sequences[n] & sequences[n + 10_000]) for n in range(0, 3000, 10))
    assert together >= 0.9 * 300
