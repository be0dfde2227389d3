"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The parts of a block of vectors are kept in metric trees, built once from the
middle out: a few anchors, each the point furthest from those before it, own
the points nearest to them; anchors are joined into ever larger balls up to
the root, and split in the same way down to small leaves. Every ball knows
the count and the sum of its points.

To assign all points, the list of entries that may be nearest goes down the
tree. A ball drops each entry that lies, for the whole ball, beyond the plane
half way to a nearer one. When one entry is left, it owns the ball, and the
ball's count and sum are added as they are. Only leaves with several entries
left compare their points, so the result is that of comparing everything.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.keys import key_table
from logtide.llm.text_arrays import map_in_small_batches
from logtide.llm.vectors import scaled, squared_distances, summed_by_task, whole_vectors
from logtide.session import materialize
from logtide.sources.tables import read_table

LEAF_POINTS = 32

_FOREST = pa.schema([
    ("vec_ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("vectors", pa.list_(pa.int32())),
    ("order", pa.list_(pa.int32())), ("tree_sizes", pa.list_(pa.int32())), ("links", pa.list_(pa.int32())),
    ("balls", pa.list_(pa.float64())), ("sums", pa.list_(pa.int64()))])
_FOREST_SQL = ("vec_ids array<long>, labels array<long>, vectors array<int>, order array<int>, tree_sizes array<int>,"
               " links array<int>, balls array<double>, sums array<long>")


def _lengths(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(-1))


def _anchors(x: np.ndarray) -> np.ndarray:
    """The anchor that owns each point; about the square root of their number in all."""
    anchors, owner, distance = [0], np.zeros(len(x), dtype=np.int64), _lengths(x - x[0])
    while len(anchors) ** 2 < len(x):
        far = int(distance.argmax())
        if not distance[far]:
            break
        # A point closer to its anchor than half way to the new one stays.
        half_way = _lengths(x[anchors] - x[far]) / 2
        near = np.flatnonzero(distance > half_way[owner])
        to_new = _lengths(x[near] - x[far])
        closer = to_new < distance[near]
        owner[near[closer]], distance[near[closer]] = len(anchors), to_new[closer]
        anchors.append(far)
    return owner


class Tree:
    """Balls over points. ``links``: two child balls, or -1 and a stretch of ``order``; the last ball is the root."""

    def __init__(self, order: np.ndarray, links: np.ndarray, balls: np.ndarray, sums: np.ndarray):
        self.order, self.links, self.sums = order, links.reshape(-1, 4), sums.reshape(len(links) // 4, -1)
        balls = balls.reshape(len(self.links), -1)
        self.radius, self.centre = balls[:, 0], balls[:, 1:]


class _Builder:
    def __init__(self, x: np.ndarray):
        self.x, self.points = x, x.astype(np.float64)
        self.order: list[np.ndarray] = []
        self.placed = 0
        self.links: list[tuple] = []
        self.balls: list[np.ndarray] = []
        self.sums: list[np.ndarray] = []
        self.grow(np.arange(len(x)))

    def _add(self, link: tuple, radius: float, sums: np.ndarray, centre: np.ndarray) -> int:
        self.links.append(link)
        self.balls.append(np.concatenate([[radius], centre]))
        self.sums.append(sums)
        return len(self.links) - 1

    def grow(self, rows: np.ndarray) -> int:
        """The ball of these points, with everything below it."""
        x = self.points[rows]
        if len(rows) > LEAF_POINTS and (x != x[0]).any():
            owner = _anchors(x)
            return self._join([self.grow(rows[owner == i]) for i in range(owner.max() + 1)])
        sums = np.concatenate([[len(rows)], self.x[rows].sum(0)])
        centre = sums[1:] / len(rows)
        start = self.placed
        self.placed += len(rows)
        self.order.append(rows)
        return self._add((-1, -1, start, self.placed), _lengths(x - centre).max(), sums, centre)

    def _join(self, balls: list[int]) -> int:
        """Join the two balls that fit into the smallest one, until one is left."""
        at = np.array(balls)
        radius, centre = np.array([self.balls[b][0] for b in balls]), np.array([self.balls[b][1:] for b in balls])
        wide = _lengths(centre[:, None] - centre) + radius[:, None] + radius
        np.fill_diagonal(wide, np.inf)
        for _ in balls[1:]:
            i, j = divmod(int(wide.argmin()), len(wide))
            sums = self.sums[at[i]] + self.sums[at[j]]
            middle = sums[1:] / sums[0]
            reach = max(_lengths(centre[i] - middle) + radius[i], _lengths(centre[j] - middle) + radius[j])
            at[i], radius[i], centre[i] = self._add((int(at[i]), int(at[j]), 0, 0), reach, sums, middle), reach, middle
            wide[j], wide[:, j] = np.inf, np.inf
            row = np.where(np.isinf(wide[i]), np.inf, _lengths(centre - middle) + radius + reach)
            wide[i], wide[:, i] = row, row
        return len(self.links) - 1


def candidates(tree: Tree, entries: np.ndarray, to_leaves: bool = False
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Balls that one entry owns and that entry; leaves still open and the entries each has left.

    With ``to_leaves`` owned balls are followed down, so that all leaves are returned.
    """
    entries = entries.astype(np.float64)
    between = _lengths(entries[:, None] - entries)
    ball, left = np.array([len(tree.links) - 1]), np.ones((1, len(entries)), dtype=bool)
    owned, owners, leaves, open_ = [], [], [], []
    while len(ball):
        distance = np.where(left, _lengths(tree.centre[ball][:, None] - entries), np.inf)
        nearest = distance.argmin(1)
        apart = between[nearest]
        with np.errstate(divide="ignore", invalid="ignore"):  # a little closer, as rounding may err
            plane = (distance ** 2 * (1 - 1e-14) - distance.min(1, keepdims=True) ** 2 * (1 + 1e-14)) / (2 * apart)
        beyond = (apart == 0) | (plane > (tree.radius[ball] * (1 + 1e-9) + 1e-6)[:, None])
        beyond[np.arange(len(ball)), nearest] = False
        left = left & ~beyond
        single, leaf = left.sum(1) == 1, tree.links[ball, 0] < 0
        if not to_leaves:
            owned.append(ball[single])
            owners.append(nearest[single])
            ball, left, leaf = ball[~single], left[~single], leaf[~single]
        leaves.append(ball[leaf])
        open_.append(left[leaf])
        ball, left = tree.links[ball[~leaf], :2].ravel(), np.repeat(left[~leaf], 2, axis=0)
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *owned]), np.concatenate([none, *owners]), np.concatenate(leaves), np.concatenate(open_)


def nearest_entries(tree: Tree, x: np.ndarray, entries: np.ndarray, leaves: np.ndarray, left: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The points of these leaves, the nearest entry of each among those left, and the squared distance."""
    start, end = tree.links[leaves, 2], tree.links[leaves, 3]
    size = end - start
    place = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
    rows = tree.order[place]
    distance = np.where(np.repeat(left, size, axis=0), squared_distances(x[rows], entries), np.iinfo(np.int64).max)
    return rows, distance.argmin(1), distance.min(1, initial=np.iinfo(np.int64).max)


def build_tree(x: np.ndarray) -> Tree:
    made = _Builder(x)
    return Tree(np.concatenate(made.order), np.array(made.links).ravel(), np.array(made.balls).ravel(),
                np.array(made.sums).ravel())


def _plant(scale: int, parts: int):
    """Batches of rows as blocks, with one tree for each part."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = scaled(batch.column("vector"), scale)
            trees = [build_tree(part) for part in np.split(x, parts, axis=1)]
            columns = [batch.column("vec_id").to_pylist(), batch.column("label").to_pylist(), x.ravel(),
                       np.concatenate([t.order for t in trees]), [len(t.links) for t in trees],
                       np.concatenate([t.links.ravel() for t in trees]),
                       np.concatenate([np.column_stack([t.radius, t.centre]).ravel() for t in trees]),
                       np.concatenate([t.sums.ravel() for t in trees])]
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, _FOREST, strict=True)],
                                             schema=_FOREST)
    return run


def _trees(batch: pa.RecordBatch, row: int, parts: int) -> list[tuple[Tree, np.ndarray]]:
    """The tree of each part of one block, and the part's points."""
    order, sizes, links, balls, sums, x = (batch.column(name)[row].values.to_numpy() for name in
                                           ("order", "tree_sizes", "links", "balls", "sums", "vectors"))
    ends = np.cumsum(sizes)[:-1]
    width = len(balls) // sizes.sum()
    points = np.split(x.astype(np.int64).reshape(len(order) // parts, -1), parts, axis=1)
    return [(Tree(*arrays), part) for *arrays, part in zip(
        np.split(order, parts), np.split(links, 4 * ends), np.split(balls, width * ends), np.split(sums, width * ends),
        points, strict=True)]


def _entry_sums(codebooks: np.ndarray):
    """For each part and entry, the number of a batch's points that it owns, and their sum."""
    parts, n, width = codebooks.shape

    def total(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((parts, n, width + 1), dtype=np.int64)
        for row in range(batch.num_rows):
            for (tree, x), entries, into in zip(_trees(batch, row, parts), codebooks, sums, strict=True):
                owned, owners, leaves, left = candidates(tree, entries)
                np.add.at(into, owners, tree.sums[owned])
                rows, entry, _ = nearest_entries(tree, x, entries, leaves, left)
                np.add.at(into[:, 1:], entry, x[rows])
                into[:, 0] += np.bincount(entry, minlength=n)
        return sums

    return total


def _encode(codebooks: np.ndarray):
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                vec_ids, labels = batch.column("vec_ids")[row].values, batch.column("labels")[row].values
                codes, error = np.zeros((len(vec_ids), len(codebooks)), dtype=np.uint8), np.zeros(len(vec_ids), dtype=np.int64)
                for part, (tree, x) in enumerate(_trees(batch, row, len(codebooks))):
                    _, _, leaves, left = candidates(tree, codebooks[part], to_leaves=True)
                    rows, entry, distance = nearest_entries(tree, x, codebooks[part], leaves, left)
                    codes[rows, part] = entry
                    error[rows] += distance
                yield pa.RecordBatch.from_arrays(
                    [vec_ids, labels, pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(error)],
                    names=["vec_id", "label", "code", "error"])
    return run


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                   vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The ``code`` of each vector, two hex digits a part, and its ``error``: the squared distances to the entries.

    Components are multiplied by ``scale`` and rounded down. Vectors that are
    null, or have a null, NaN or infinite component, are left out, as are those
    of another length than most. Codebooks start as the parts of the vectors
    with the smallest ids (nulls last), fewer than ``entries`` if there are
    fewer vectors. Equally near entries: the first wins. Unused entries stay.
    Repeated rows count each time. ``label_error`` adds the errors up over equal
    labels, null being one. All rows carry the SHA-256 of the codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a part's code is one byte: 1 to 256 entries")
    lengths = vectors.groupBy(F.size(vector).alias("dims")).count().where("dims > 0")
    usual = lengths.orderBy(F.desc("count"), "dims").first()
    dims = usual["dims"] if usual else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components cannot be cut into {parts} equal parts")
    kept = whole_vectors(vectors, dims, vector).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"),
        F.col(vector).alias("vector"))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    start = scaled(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), scale) if first else np.zeros(
        (0, dims), dtype=np.int64)
    codebooks = np.stack(np.split(start, parts, axis=1))

    forest = materialize(map_in_small_batches(kept, _plant(scale, parts), _FOREST_SQL), "vector-trees")
    for _ in range(rounds if first else 0):
        sums = summed_by_task(forest, _entry_sums(codebooks), "long").reshape(parts, len(first), -1)
        codebooks = np.where(sums[..., :1] > 0, sums[..., 1:] // np.maximum(sums[..., :1], 1), codebooks)
    encoded = materialize(forest.mapInArrow(_encode(codebooks), "vec_id long, label long, code string, error long"),
                          "vector-codes")

    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    of_label = key_table(encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
                         .withColumnRenamed("label", "of_label"))
    return (encoded.join(of_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of the embedding vectors."""
    return encode_vectors(read_table(spark, folder, "embeddings"))
