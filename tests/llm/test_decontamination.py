import hashlib
import re

from pyspark.sql import functions as F

from logtide.llm import decontamination
from logtide.llm.decontamination import find_contamination, remove_contaminated
from logtide.sources.tables import read_table
from tests.llm.rows import ODD, documents, prose


def _words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def brute_force(docs, items, window=13):
    """(doc_id, words, hit words, items hit) of every document, one by one."""
    wanted = {}
    for item, text in items:
        words = _words(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            wanted.setdefault(tuple(words[i:i + n]), set()).add(item)
    out = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for n in {len(w) for w in wanted}:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in wanted:
                    hit.update(range(i, i + n))
                    found |= wanted[w]
        ids = sorted(str(x) for x in found if x is not None)
        out.append((doc_id, len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                    len(hit) > 0 and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def test_whole_tables_match_a_document_by_document_search(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        docs = read_table(spark, folder, "documents").select("doc_id", "text").collect()
        items = read_table(spark, folder, "benchmark").select("item_id", "text").collect()
        found = decontamination.benchmark_overlap(spark, folder).collect()
        assert sorted(map(tuple, found), key=str) == brute_force(docs, items)
        assert any(row["n_hit"] for row in found)


def test_short_items_odd_texts_and_blocks_of_windows(spark):
    item = prose(1, 30)
    items = [(1, item), (2, "Same ROW"), (3, None), (4, ""), (None, prose(2, 14)), (1, item), (5, "日本語 🙂")]
    rows = [*ODD, (1, prose(3, 50) + " " + item.upper()), (2, prose(2, 14)), (3, " ".join(item.split()[:12]))]
    docs = documents(spark, rows).withColumn("items", F.lit("a column of the same name"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = [(x[0], x[1], x[2], x[3], x[5]) for x in brute_force(rows, items)]
    for max_windows in (500_000, 7):
        found = find_contamination(docs, benchmark, max_windows=max_windows)
        got = found.select("doc_id", "n_words", "n_hit", F.size("items"), "contaminated").collect()
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_contaminated_documents_go_and_clean_ones_stay_whole(spark):
    item = prose(1, 30)
    docs = documents(spark, [(1, prose(2, 100) + " " + item), (2, prose(3, 100)), (3, None),
                             (4, prose(4, 3000) + " " + item)])
    kept = remove_contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(kept.collect()) == sorted(docs.where("doc_id > 1").collect())


def test_empty_tables(spark):
    docs, items = documents(spark, [(1, "some words")]), spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in find_contamination(docs, items).collect()] == [0]
    assert find_contamination(docs.limit(0), items).collect() == []
