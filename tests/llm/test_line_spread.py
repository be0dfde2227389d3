from logtide.llm.line_spread import remove_spread_lines, spread_lines
from tests.llm.rows import ODD, documents, prose


def test_only_lines_on_enough_sites_go_and_the_first_document_keeps_them(spark):
    rows = [(i, f"{prose(i, 20)}\n  Follow US {'' if i % 2 else ' '}\n\nOnly here", f"site{i % 12}") for i in range(48)]
    rows += [(100 + i, f"{prose(i + 100, 20)}\nnine sites", f"site{i % 9}") for i in range(30)] + ODD
    found = {(r["doc_id"], r["text"]): r for r in remove_spread_lines(documents(spark, rows)).collect()}
    assert len(found) == len(set((i, t) for i, t, *_ in rows))
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        if doc_id and 0 < doc_id < 48:
            lines = [x for x in lines if x.strip().lower() not in ("follow us", "only here")]
        assert (doc_id, "\n".join(lines) if text is not None else None) in found


def test_counts_at_the_limit_are_exact(spark):
    rows = [(line, f"s{site}") for line in range(60) for site in range(70 + line)] * 2
    lines = spark.createDataFrame(rows, "line long, site string")
    assert sorted(r["line"] for r in spread_lines(lines, 100).collect()) == list(range(30, 60))


def test_empty_table(spark):
    assert remove_spread_lines(documents(spark, [])).collect() == []
