import hashlib
import re

from logtide.llm.personal_data import find_personal_data, personal_data_spans
from logtide.sources.tables import read_table
from tests.llm.rows import ODD, documents

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

# Addresses and numbers made up for the test.
TRICKY = ["a@b.c_d@e.f.g @x a@b", "1.2.3.4.5.6.7.8 300.1.1.1 01.002.3.4", "4111 1111-1111 1111 and 4111 1111 1111 1112",
          "+1 (212) 555-0100. +12 +1((((2", "🙂 me@host.example é 10.0.0.1", "12-" * 9000 + "1", "a" * 60_000 + "@"]


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _valid(k, m[0])]


def test_usual_forms_match_a_plain_search(spark, data_root):
    tricky = documents(spark, [*ODD[:8], *enumerate(TRICKY)])
    for docs in (read_table(spark, f"{data_root}/odd", "documents"), tricky):
        expected = sorted((str(r["doc_id"]), brute_force(r["text"])) for r in docs.collect())
        found = find_personal_data(docs).collect()
        assert sorted((str(r["doc_id"]), [tuple(s)[:3] for s in r["base"]]) for r in found) == expected


def test_digest_lists_the_usual_spans(spark, data_root):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, f"{data_root}/sf0.001", "documents").collect()}
    for r in personal_data_spans(spark, f"{data_root}/sf0.001").collect():
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in brute_force(texts[r["doc_id"]]))
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and r["spans"] == listed


def test_unusual_forms_that_labelers_agree_on_are_added(spark):
    usual = [(i, f"Please call +1 (212) 555-{1000 + i} or mail me{i}@host{i}.com today") for i in range(200)]
    more = [(500, "You can call (212) 555-0199 any time"), (501, "order 999 100 0000 shipped"),
            (502, "contact jo (at) example (dot) com")]
    found = {r["doc_id"]: r["added"] for r in find_personal_data(documents(spark, usual + more)).collect()}
    assert {i: [s["kind"] for s in x] for i, x in found.items() if x} == {500: ["phone"], 502: ["email"]}


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
