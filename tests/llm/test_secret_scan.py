import random

from logtide.llm.secret_scan import find_candidates, label_known, remove_false_positives
from tests.llm.rows import ODD, documents, prose


def _rows(seed):
    """Texts with keys, numbers and file names, all made up for the test."""
    draw = random.Random(seed)
    secret = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    rows = []
    for i in range(150):
        rows += [(3 * i, f"{prose(i, 9)} password={secret(24)} and more"),
                 (3 * i + 1, f"call {draw.randrange(10**17, 10**18)} for the order"),
                 (3 * i + 2, f"see static/report/summary/version{i} of the report summary version static")]
    return rows


def test_the_forest_tells_new_secrets_from_other_tokens(spark):
    labelled = label_known(find_candidates(documents(spark, _rows(1))))
    candidates = find_candidates(documents(spark, [*_rows(2), *ODD]))
    found = {r["doc_id"] for r in remove_false_positives(candidates, labelled).collect()}
    secrets = set(range(0, 450, 3))
    assert len(found & secrets) >= 0.95 * len(secrets) and len(found - secrets) <= 5


def test_assigned_values_of_any_kind_are_judged(spark):
    # All credentials are made up for the test.
    values = {500: ('password = "Tr0ub4dor&3"', "Tr0ub4dor&3"), 501: ("see postgres://bob:p.w!9$x@db/shop", "p.w!9$x"),
              502: ("Server=a;Pwd=k$7;Database=b", "k$7"), 503: ("{'api_key': 'QwXz.RtYp=Lk'}", "QwXz.RtYp=Lk"),
              504: ("the token: Zq!x@Vv.", "Zq!x@Vv"), 505: ('secret="two w0rds"', "two w0rds")}
    texts = {i: f"é🙂 {text} and more" for i, (text, _) in values.items()}
    prose_rows = [(1000 + i, f"the secret: {word} is ordinary") for i, word in enumerate(["patience", "practice"] * 30)]
    draw = random.Random(5)
    passwords = [(2000 + i, "password: " + "".join(draw.choice(x) for x in ["abcdefgh", "JKLMNP", "23456789", "!$%&@"] * 2))
                 for i in range(100)]
    candidates = find_candidates(documents(spark, [*_rows(1), *prose_rows, *passwords, *texts.items(), (600, 'pwd = ""')]))
    spans = {r["doc_id"]: r for r in candidates.where("doc_id between 500 and 999").collect()}
    assert {i: r["value"] for i, r in spans.items()} == {i: v for i, (_, v) in values.items()}
    assert all(texts[i][r["start"]:r["end"]] == r["value"] for i, r in spans.items())
    found = {r["doc_id"] for r in remove_false_positives(candidates, label_known(candidates)).collect()}
    assert len(found & {i for i, _ in passwords}) >= 95 and 500 in found
    assert not found & {i for i, _ in prose_rows}


def test_rare_labels_take_part_in_training(spark):
    candidates = find_candidates(documents(spark, [r for r in _rows(3) if r[0] % 3 or r[0] < 6]))
    found = remove_false_positives(candidates, label_known(candidates), max_training=8).collect()
    assert len(found) < candidates.count() and all(r["probability"] != 0.5 for r in found)


def test_places_are_code_points_and_empty_tables_work(spark):
    text = "é🙂 key 0123456789abcdef0123"
    found = find_candidates(documents(spark, [(1, text), (2, None)])).collect()
    assert [text[r["start"]:r["end"]] for r in found] == ["0123456789abcdef0123"]
    nothing = find_candidates(documents(spark, []))
    assert remove_false_positives(nothing, label_known(nothing)).collect() == []
