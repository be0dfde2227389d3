from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logtide.llm.mixing import mix_documents, mixing_plan, source_mix, source_targets
from tests.llm.rows import ODD, documents, prose


def test_targets_stop_at_twice_the_size_and_share_the_excess():
    targets = source_targets({"b": 1000, "a": 100, None: 3000, "c": 0})
    assert targets["a"] == 200 and targets["c"] == 0  # weights 3 and 2, both full
    left = 1.5 * 4100 - 200
    assert targets["b"] == pytest.approx(left / 4) and targets[None] == pytest.approx(left * 3 / 4)
    assert source_targets({}) == {}


def test_sources_come_near_their_targets(spark):
    rows = [(i, prose(i, 20 + i % 90), f"s{i % 7 if i % 3 else 0}") for i in range(4000)] + \
           [(i, t, None) for i, t in ODD]
    docs = documents(spark, rows)
    plan = mixing_plan(docs).collect()
    assert len(plan) == len(rows)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in plan:
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for source, words in taken.items():
        assert abs(words - target[source]) <= largest[source] / 2 + 1
    assert sorted(map(str, plan)) == sorted(map(str, mixing_plan(docs.repartition(3)).collect()))
    mixed = Counter((r["doc_id"], r["text"]) for r in mix_documents(docs).collect() if r["text"] and r["text"].strip())
    assert sum(mixed.values()) == sum(r["copies"] for r in plan if r["size"])


def test_preferred_documents_are_taken_more_often(spark):
    docs = documents(spark, [(i, prose(i, 30)) for i in range(2000)])
    preference = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    taken = Counter()
    for r in mixing_plan(docs, preference, share=0.4).collect():
        taken[r["doc_id"] % 2] += r["copies"]
    assert sum(taken.values()) == 800 and 2.5 < taken[0] / taken[1] < 3.5


def test_real_and_empty_tables(spark, data_root):
    assert source_mix(spark, f"{data_root}/odd").count() == 1000
    assert mixing_plan(documents(spark, [])).collect() == []
