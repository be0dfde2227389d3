"""Vector clusters and codes against versions that compare every vector with every centre."""

import hashlib
import math

import numpy as np
import pytest

from logtide.llm import vector_clusters, vector_codes
from logtide.llm.vector_clusters import cluster_vectors
from logtide.llm.vector_codes import build_tree, candidates, encode_vectors, nearest_entries
from logtide.llm.vectors import squared_distances
from logtide.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string"


def _whole(rows, dims, factor):
    return [(i, [math.floor(factor * x) for x in v], label) for i, v, label in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]


def _nearest(x, centres):
    return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), i) for i, c in enumerate(centres))


def _moved(members, old):
    return [sum(column) // len(members) for column in zip(*members, strict=True)] if members else old


def brute_clusters(rows, clusters, rounds, dims):
    kept = _whole(rows, dims, 256)
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centres = [x for _, x, _ in order[:clusters]]
    for _ in range(rounds):
        placed = [_nearest(x, centres)[1] for _, x, _ in kept]
        centres = [_moved([x for (_, x, _), p in zip(kept, placed, strict=True) if p == c], old) for c, old in enumerate(centres)]
    final = [(i, *_nearest(x, centres)) for i, x, _ in kept]
    inertia = {c: sum(d for _, d, p in final if p == c) for c in range(len(centres))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, d, c in final)


def brute_codes(rows, parts, entries, rounds, dims):
    kept = _whole(rows, dims, 4096)
    cut = lambda x: [x[k:k + dims // parts] for k in range(0, dims, dims // parts)]
    kept = [(i, cut(x), label) for i, x, label in kept]
    first = sorted(kept, key=lambda r: r[0])[:entries]
    books = [[x[p] for _, x, _ in first] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            at = [_nearest(x[p], book)[1] for _, x, _ in kept]
            books[p] = [_moved([x[p] for (_, x, _), a in zip(kept, at, strict=True) if a == e], old) for e, old in enumerate(book)]
    found = [(i, [_nearest(x[p], books[p]) for p in range(parts)], label) for i, x, label in kept]
    errors = {}
    for _, near, label in found:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in near)
    digest = hashlib.sha256(",".join(str(v) for book in books for e in book for v in e).encode()).hexdigest()
    return sorted((i, "".join(f"{e:02x}" for _, e in near), sum(d for d, _ in near), errors[label], digest)
                  for i, near, label in found)


def _vectors(n, dims=8, seed=1):
    """Loose groups of vectors, with copies, ties on a coarse grid and damaged rows."""
    draw = np.random.default_rng(seed)
    middles = draw.normal(size=(6, dims))
    rows = [(i, (middles[i % 6] + draw.normal(size=dims) * 0.3).tolist(), i % 4) for i in range(n)]
    rows += [(n + i, (draw.integers(-2, 3, dims) / 2).tolist(), None) for i in range(n // 4)]
    rows += [(2 * n + i, [0.5] * dims, 7) for i in range(n // 3)]
    rows += [(3 * n, None, 1), (3 * n + 1, [], 1), (3 * n + 2, [None] + [0.0] * (dims - 1), 1),
             (3 * n + 3, [math.nan] * dims, 1), (3 * n + 4, [math.inf] + [0.0] * (dims - 1), 1), (3 * n + 5, [1.0], 1)]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "own column") for r in rows], SCHEMA).repartition(5)


def _got(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("clusters", [1, 2, 11, 5000])
def test_clusters_match_comparing_everything(spark, clusters):
    rows = _vectors(600)
    found = cluster_vectors(_frame(spark, rows), clusters=clusters, dims=8, rounds=5 if clusters < 5000 else 1)
    assert _got(found) == brute_clusters(rows, clusters, 5 if clusters < 5000 else 1, 8)


def test_few_vectors_are_compared_again(spark, monkeypatch):
    states, write = [], vector_clusters.materialize
    monkeypatch.setattr(vector_clusters, "materialize", lambda df, name: states.append(write(df, name)) or states[-1])
    cluster_vectors(_frame(spark, _vectors(3000)[:3000]), clusters=6, dims=8)
    looked = [s.agg({"rescanned": "sum"}).first()[0] for s in states[:-1]]
    assert looked[0] == 3000 and looked[-1] < 1500


def test_codes_match_comparing_everything(spark):
    rows = _vectors(900)
    assert _got(encode_vectors(_frame(spark, rows), parts=2, entries=16)) == brute_codes(rows, 2, 16, 6, 8)
    assert _got(encode_vectors(_frame(spark, rows[:3]), parts=4)) == brute_codes(rows[:3], 4, 16, 6, 8)


def test_embedding_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        table = read_table(spark, f"{data_root}/{folder}", "embeddings")
        rows = [(r["vec_id"], r["embedding"], r["label"]) for r in table.collect()]
        assert _got(vector_clusters.embedding_clusters(spark, f"{data_root}/{folder}")) == brute_clusters(rows, 40, 5, 64)
        assert _got(vector_codes.embedding_codes(spark, f"{data_root}/{folder}")) == brute_codes(rows, 8, 16, 6, 64)


def test_no_vectors_and_large_components(spark):
    for rows in ([], [(1, None, 1)]):
        assert cluster_vectors(_frame(spark, rows), dims=8).collect() == []
        assert encode_vectors(_frame(spark, rows)).collect() == []
    far = [(1, [1e300] * 8, 1), (2, [-1e300] * 8, 1), (2, [-1e300] * 8, 1), (None, [0.0] * 8, None)]
    assert [r["distance"] for r in cluster_vectors(_frame(spark, far), dims=8).collect()] == [0] * 4
    assert [r["error"] for r in encode_vectors(_frame(spark, far)).collect()] == [0] * 4


def test_trees_decide_most_points_without_comparing_them():
    draw = np.random.default_rng(3)
    x = (draw.integers(0, 6, (4000, 1)) * 1000 + draw.normal(size=(4000, 3)) * 20).astype(np.int64)
    entries = np.arange(8)[:, None] * np.full((1, 3), 900)
    tree = build_tree(x)
    owned, owners, leaves, left = candidates(tree, entries)
    rows, near, _ = nearest_entries(tree, x, entries, leaves, left)
    assert tree.sums[owned, 0].sum() + len(rows) == 4000 and len(rows) < 1000
    counts = np.bincount(squared_distances(x, entries).argmin(1), minlength=8)
    np.add.at(got := np.bincount(near, minlength=8), owners, tree.sums[owned, 0])
    assert (got == counts).all()
