import re
from collections import Counter

from logtide.llm import line_quality
from logtide.llm.line_quality import clean_documents, judge_documents, remove_rejected
from logtide.sources.tables import read_table
from tests.llm.rows import ODD, documents, edited, prose

WORD = r"[^\x20\x09-\x0D]+"
STATISTICS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def brute_force(doc_id, text):
    """The basic statistics of one text, word by word."""
    words = re.findall(WORD, text or "")
    lines = Counter(x for x in (text or "").split("\n") if re.search(WORD, x))
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            lines.total() - len(lines), len(repeated), failed)


def test_statistics_match_a_word_by_word_count(spark, data_root):
    for docs in (read_table(spark, f"{data_root}/sf0.001", "documents"),
                 read_table(spark, f"{data_root}/odd", "documents"), documents(spark, ODD)):
        expected = [brute_force(r["doc_id"], r["text"]) for r in docs.collect()]
        got = judge_documents(docs).select(STATISTICS).collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_documents_of_little_but_boilerplate_go(spark):
    menu = "Home  News Contact 2024 about us and all the other pages\nCopyright 2024 by the owners of this site"
    own = [(i, f"{prose(i, 200)}\n{menu.upper().replace('2024', str(1900 + i))}", "a") for i in range(12)]
    rows = [*own, (100, menu + "\na few words more than that are here", "a"),
            (101, menu + "\na few words more than that are here", "b"), (102, prose(102, 60), None)]
    verdict = {r["doc_id"]: r for r in judge_documents(documents(spark, rows)).collect()}
    assert [i for i, r in verdict.items() if not r["kept"]] == [100]
    assert verdict[0]["boilerplate_words"] == verdict[100]["boilerplate_words"] == 19
    assert verdict[101]["boilerplate_words"] == 0
    kept = remove_rejected(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(12), 101, 102]


def test_copies_of_a_document_are_not_boilerplate(spark):
    text = prose(1, 120)
    near = [(i, "\n".join(edited(line, i * 50 + k, 0.01) for k, line in enumerate(text.split("\n"))), "a")
            for i in range(40)]
    exact = [(i, prose(2, 90), "a") for i in range(100, 140)]
    assert all(r["kept"] for r in judge_documents(documents(spark, near + exact)).collect())


def test_a_site_of_template_pages_has_boilerplate(spark):
    menu = prose(1, 60)
    pages = [(i, f"{menu}\n{prose(i, 15)}", "a") for i in range(100, 200)]
    copies = [(i, f"{prose(2, 60)}\n{prose(i, 2)}", "b") for i in range(200, 300)]
    verdict = {r["doc_id"]: r for r in judge_documents(documents(spark, pages + copies)).collect()}
    assert {(verdict[i]["boilerplate_words"], verdict[i]["kept"]) for i in range(100, 200)} == {(60, False)}
    assert {(verdict[i]["boilerplate_words"], verdict[i]["kept"]) for i in range(200, 300)} == {(0, True)}


def test_clean_texts_lose_their_boilerplate_lines_only(spark):
    own = {i: f"{prose(i, 60)}\n\né🙂 {prose(i + 50, 9)}" for i in range(12)}
    rows = [(i, f"Home News Contact {i:02}\n{text}\nAll rights reserved", "a") for i, text in own.items()]
    rows += [(100, f"Home News Contact 01\n{own[1]}", "b"), (101, "home news contact 07", "a"), (102, None, "a")]
    docs = documents(spark, rows)
    clean = clean_documents(docs)
    assert clean.schema.names == docs.schema.names
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in clean.collect()}
    assert found == {i: (text, len(text)) for i, text in [*own.items(), (100, rows[12][1])]}


def test_empty_table(spark):
    assert judge_documents(documents(spark, [])).collect() == []
    assert line_quality.remove_rejected(documents(spark, [])).collect() == []
    assert clean_documents(documents(spark, [])).collect() == []


def test_a_text_without_a_site_is_not_taken_for_a_site_without_a_text(spark):
    text = prose(1, 40)
    kept = clean_documents(documents(spark, [(1, None, text), (2, text, None)]))
    assert [r["doc_id"] for r in kept.collect()] == [2]
