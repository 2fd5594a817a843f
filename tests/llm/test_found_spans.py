"""Secrets and personal data against direct searches; every credential and address here is made up."""

import random
import re

from cinelake.llm import credentials, privacy
from tests.llm.conftest import COLUMNS, prose


def direct_secrets(text):
    found = [("assign", m.start(), m.end()) for m in credentials.ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [("hex", m.start(), m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_equal_a_direct_search():
    parts = ["PassWord", "token", "api_key", "apikey", "=", ":", "'", " ", "AKIA", "ABCDEFGHIJKLMNOPQRST", "deadbeef0123", "İ", "abc"]
    pick = random.Random(3)
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=12))
        assert sorted(s for s in credentials.find_secrets(text) if s[0] in credentials.BASE_KINDS) == direct_secrets(text)


def test_tokens_count_only_with_their_checksum():
    body = "abcdefghij" * 3
    right, wrong = f"ghp_{body}{credentials.checksum(body)}", f"ghp_{body}000000"
    assert [s[0] for s in credentials.find_secrets(f"x {right} {wrong}")] == ["checked_token"]
    key = "-----BEGIN PRIVATE KEY-----\nMIIB\n-----END PRIVATE KEY-----"
    assert credentials.masked(f"a {key} b token: {'z' * 9}!") == "a <private_key> b <assign>!"


def test_secret_scan_of_odd_rows(odd_rows, no_rows):
    assert credentials.scan_secrets(odd_rows).count() == odd_rows.count()
    masked = credentials.mask_secrets(odd_rows)
    assert masked.columns == odd_rows.columns
    assert masked.exceptAll(odd_rows).count() == 0
    assert credentials.scan_secrets(no_rows).count() == 0


def direct_identifiers(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] if all(int(part) <= 255 for part in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        found += [("card", *m.span())] if 12 <= len(digits) <= 19 and privacy.luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
    return sorted(found)


def test_identifiers_equal_a_direct_search():
    parts = ["a@b.c", "@", "x.y", "-", ".", " ", "+1", "4111111111111111", "41", "10.0.0.1", "256", "0", "é", "(", "bob@", "ex.com"]
    pick = random.Random(4)
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=12))
        assert sorted(privacy.find_identifiers(text)) == direct_identifiers(text)


def test_terms_that_reveal_an_entity_are_found(spark):
    rows = [(n, f"{prose(30, n)} Zaphod wrote from z@ship.example {prose(30, n + 500)}", "en", "s", 1) for n in range(6)]
    rows += [(n, f"{prose(60, n)} wrote from", "en", "s", 1) for n in range(20, 80)] + [(99, "Ask Zaphod.", "en", "s", 1)]
    found = {r.doc_id: r.spans for r in privacy.find_personal_data(spark.createDataFrame(rows, COLUMNS), 0.8).collect()}
    assert [(s.kind, s.start, s.end) for s in found[99]] == [("term", 4, 10)]
    assert not any(found[n] for n in range(20, 80))
    assert all({"email", "term"} == {s.kind for s in found[n]} for n in range(6))


def test_redaction_removes_identifiers_and_revealing_terms(spark):
    # Made-up people and addresses; two rows share a number but not their text.
    rows = [(n, f"{prose(30, n)} Zaphod wrote from z@ship.example {prose(30, n + 500)}", "en", "s", 1) for n in range(6)]
    rows += [(n, f"{prose(60, n)} wrote from", "en", "s", 1) for n in range(20, 80)]
    rows += [(99, "Ask Zaphod.", "en", "s", 1), (99, "Call +1 555 010 9999 now", "en", "s", 1), (98, None, "en", "s", 1)]
    documents = spark.createDataFrame(rows, COLUMNS)
    found = privacy.redact_personal_data(documents, 0.8)
    assert found.columns == documents.columns
    expected = [(n, t and t.replace("Zaphod", "<term>").replace("z@ship.example", "<email>")) for n, t, *_ in rows]
    expected = [(n, t and t.replace("+1 555 010 9999", "<phone>")) for n, t in expected]
    assert sorted((r.doc_id, r.text or "") for r in found.collect()) == sorted((n, t or "") for n, t in expected)
    assert found.filter("text IS NULL").count() == 1


def test_a_name_beside_an_address_that_occurs_once_is_removed(spark):
    # Made-up people and addresses.
    rows = [(n, f"{prose(40, n)}. Ask the crew.", "en", "s", 1) for n in range(60)]
    rows += [(70, f"{prose(20, 70)}. Ask Trillian, or t@ship.example, the crew. {prose(20, 71)}", "en", "s", 1)]
    # Copies of one passage are one context, and no reason to remove its ordinary words.
    rows += [(n, "Our gleaming brochure comes from info@shop.example today", "en", "s", 1) for n in range(80, 90)]
    found = {r.doc_id: r.text for r in privacy.redact_personal_data(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found[70] == rows[60][1].replace("Trillian", "<term>").replace("t@ship.example", "<email>")
    assert "gleaming brochure comes from <email> today" in found[80]
    assert all(found[n] == rows[n][1] for n in range(60))


def test_words_belong_to_the_entities_next_to_them():
    text = "Far off. Ann a@x.example met Bob b@x.example. Not here"
    near = privacy._contexts(text, privacy.find_identifiers(text))
    assert [(c["entity"], [t["term"] for t in c["terms"]]) for c in near] == [
        ("a@x.example", ["ann", "bob", "met"]),
        ("b@x.example", ["bob", "met"]),
    ]


def test_overlapping_spans_are_replaced_together():
    spans = [{"start": 2, "end": 6, "kind": "email"}, {"start": 4, "end": 8, "kind": "term"}, {"start": 3, "end": 5, "kind": "ip"}]
    assert privacy.redacted("0123456789", spans) == "01<email>89"


def test_personal_data_of_odd_rows(odd_rows, no_rows):
    redacted = privacy.redact_personal_data(odd_rows)
    assert redacted.columns == odd_rows.columns and redacted.exceptAll(odd_rows).count() == 0
    assert privacy.find_personal_data(odd_rows).count() == odd_rows.count()
    assert privacy.find_personal_data(no_rows).count() == 0
