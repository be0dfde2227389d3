from collections import Counter, defaultdict

from logtide.llm.sharding import assign_shards, document_shards
from tests.llm.rows import ODD, documents, prose


def test_equal_shards_without_gaps_that_keep_copies_together(spark):
    rows = [*ODD]
    for i in range(300):  # groups of copies of one to eight documents, and one with a third of all
        rows += [(i * 10 + k, prose(i, 20)) for k in range(i % 9)]
    rows += [(10_000 + i, "a very common text") for i in range(600)]
    found = assign_shards(documents(spark, rows)).collect()
    slots, shards_of = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        shards_of[r["text"]].add(r["shard"])
    assert sorted(slots) == list(range(8)) and len(found) == len(rows)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    split = [t for t, shards in shards_of.items() if len(shards) > 1]
    assert len(split) <= 8 and len(shards_of["a very common text"]) <= 4


def test_real_and_empty_tables(spark, data_root):
    found = document_shards(spark, f"{data_root}/odd").collect()
    assert set(Counter(r["shard"] for r in found).values()) == {125}
    assert assign_shards(documents(spark, [])).collect() == []
    assert [r["slot"] for r in assign_shards(documents(spark, [(1, None)])).collect()] == [0]
