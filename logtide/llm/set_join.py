"""Near-duplicate texts: a Jaccard join of word-shingle sets, and the groups it links.

Two sets that are similar enough differ in at most H elements, where H follows
from their sizes. Elements are dealt by hash into more than H segments, so at
least one segment is the same in both sets, and a signature of each segment
finds the pair. The number of segments depends on a band of set sizes; a set
gives signatures for its own band and for the next, so that it meets all sets
of comparable size. For small sets a segment may also give the signatures of
its one-deletion neighbourhood, which tolerates one difference and so counts
twice; ``allocate`` takes whichever mix costs least.

Large sets give the signatures of the first 64 segments only. Segments are
random, so a similar pair shares at least a third of them on average; the
number that a pair at the threshold shares is known with its spread. Sets and
pairs that share fewer, by five standard deviations, are left out: less than
one pair in a million at the threshold, and far fewer above it. This is what
keeps passages that many texts quote from pairing all of them. Every candidate
pair is verified on the full sets.

Sets that meet under a signature are not paired off. Each is compared with a
centre, the set whose signatures are the most widely shared, which settles most of a
large group of near copies. Those still apart are compared with other centres,
drawn for each signature, until that links hardly any more. Two sets that are then still
apart can only be similar if they have enough in common inside the centre, or share elements that the
centre lacks, some of the rarest among them. Each set also has a parity sketch: every element flips one of
1024 bits. Two sketches never differ in more bits than their sets do in
elements, so a pair whose sketches differ in too many is dropped for certain,
and only what is left is compared on the full sets.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.graph import components
from logtide.llm.keys import key_table
from logtide.llm.text_arrays import (
    IS_WORD,
    LOWER_CODES,
    RunningHash,
    Texts,
    keys_within,
    lists,
    map_in_small_batches,
    mix,
    with_text_columns,
)
from logtide.session import materialize
from logtide.sources.tables import read_table

MAX_SEGMENTS = 64
PARITY_WORDS = 16
_TRIES = 8


def _differences(total_size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The most elements in which two similar sets of this total size can differ."""
    return total_size * (100 - percent) // (100 + percent)


@lru_cache
def size_bands(percent: int, largest: int) -> np.ndarray:
    """First size of each band; sets two bands apart cannot be similar."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


@lru_cache(maxsize=None)
def allocate(size: int, percent: int) -> tuple[int, int]:
    """Segments for sets of up to ``size`` elements: how many in all, and how many with one-deletion neighbourhoods.

    A segment counts once, or twice with its neighbourhood, and the counts of
    non-empty segments must exceed the differences. The cost is the number of
    signatures, where one of a single element counts for eight more, as many
    unrelated sets share single elements.
    """
    needed = _differences(2 * size, percent) + 1
    best, cheapest = (1, 0), math.inf
    for doubled in range(0, 3):
        for plain in range(max(0, needed - 2 * doubled), 2 * needed + 4):
            segments = plain + doubled
            if not segments:
                continue
            empty = (1 - 1 / segments) ** size
            spread = math.sqrt(segments * empty * (1 - empty))
            if (plain + 2 * doubled) * (1 - empty) - (spread if segments > 1 else 0) < needed:
                continue
            single = size * empty if segments > 1 else float(size == 1)
            cost = segments + 8 * single + doubled * size / segments
            if cost < cheapest:
                best, cheapest = (segments, doubled), cost
            break
    return best


def _fewest_shared(segments: np.ndarray, given: np.ndarray, differences: np.ndarray) -> np.ndarray:
    """How many of the given segments a similar pair shares, less five standard deviations."""
    same = (1 - 1 / segments) ** differences
    both = np.maximum(0, 1 - 2 / segments) ** differences
    variance = given * same * (1 - same) + given * (given - 1) * (both - same * same)
    return np.maximum(1, np.floor(given * same - 5 * np.sqrt(np.maximum(variance, 0)))).astype(np.int64)


def _signatures(elements: np.ndarray, set_of: np.ndarray, sizes: np.ndarray, percent: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of each set, the number of the set each belongs to, and the fewest that a similar set shares."""
    found, owners = [], []
    fewest = np.full(len(sizes), MAX_SEGMENTS, dtype=np.int64)
    bands = size_bands(percent, int(sizes.max(initial=1)) * 2)
    own = np.searchsorted(bands, sizes, side="right") - 1
    for band in (own, own + 1):
        largest = bands[band + 1] - 1
        shape = np.array([allocate(int(n), percent) for n in largest.tolist()]).reshape(-1, 2)
        segments, doubled = shape[:, 0], shape[:, 1]
        partner = np.minimum(largest, sizes * 100 // percent)
        needed = _differences(sizes + partner, percent) + 1
        open_sets = sizes > 0
        for attempt in range(_TRIES):
            mine = open_sets[set_of]
            if not mine.any():
                break
            x, s = elements[mine], set_of[mine]
            place = (mix(x + np.uint64(attempt + 1)) % segments[s].astype(np.uint64)).astype(np.int64)
            low = place < MAX_SEGMENTS
            x, s, place = mix(x[low] + np.uint64(77)), s[low], place[low]
            slot = s * MAX_SEGMENTS + place
            sums = np.zeros(len(sizes) * MAX_SEGMENTS, dtype=np.uint64)
            np.add.at(sums, slot, x)
            held = np.bincount(slot, minlength=len(sums))
            label = mix(band.astype(np.uint64) * np.uint64(_TRIES) + np.uint64(attempt))
            name = lambda total, at: mix(total + mix(label[at // MAX_SEGMENTS] + (at % MAX_SEGMENTS).astype(np.uint64)))
            full = np.flatnonzero(held)
            found.append(name(sums[full], full))
            owners.append(full // MAX_SEGMENTS)
            near = (place < doubled[s]) & (held[slot] > 1)
            found.append(name(sums[slot[near]] - x[near], slot[near]))
            owners.append(s[near])

            given = np.bincount(full // MAX_SEGMENTS, minlength=len(sizes))
            twice = (held.reshape(-1, MAX_SEGMENTS) > 1) & (np.arange(MAX_SEGMENTS) < doubled[:, None])
            short = open_sets & (given + twice.sum(axis=1) < needed) & (segments <= MAX_SEGMENTS)
            if not attempt:  # segments empty in both sets have no signature
                usual = np.minimum(segments, MAX_SEGMENTS)
                share = _fewest_shared(segments, usual, needed - 1) - (usual - given)
                fewest = np.minimum(fewest, np.maximum(share, 1))
            open_sets = short
        rest = np.flatnonzero(open_sets)
        found.append(mix(band[rest].astype(np.uint64) + np.uint64(1 << 40)))
        owners.append(rest)
    return np.concatenate(found), np.concatenate(owners), fewest


def _shingles(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, text after text, and the number of their text."""
    words = texts.words(IS_WORD)
    running, starts = RunningHash(words.hashes(LOWER_CODES)), words.windows(n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    hashes = np.concatenate([running.of(starts, starts + n),
                             running.of(words.first[:-1][short], words.first[1:][short])])
    text_of = np.concatenate([words.text_of()[starts], short])
    _, one = np.unique(keys_within(text_of, hashes), return_index=True)
    one = one[np.argsort(text_of[one], kind="stable")]
    return hashes[one], text_of[one]


def _whole_sets(n: int):
    def compute(texts: Texts, _rows: pa.RecordBatch) -> list:
        elements, set_of = _shingles(texts, n)
        bit = (mix(elements + np.uint64(99)) % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
        parity = np.zeros(len(texts) * PARITY_WORDS, dtype=np.uint64)
        np.bitwise_xor.at(parity, set_of * PARITY_WORDS + bit // 64, np.uint64(1) << (bit % 64).astype(np.uint64))
        return [lists(elements.view(np.int64), np.searchsorted(set_of, np.arange(len(texts) + 1))),
                lists(parity.view(np.int64), np.arange(len(texts) + 1) * PARITY_WORDS)]

    return compute


def _close(percent: int) -> Column:
    """Whether the parity sketches of x and y differ in no more bits than similar sets may in elements."""
    bits = sum(F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_WORDS))
    return bits * (100 + percent) <= (F.col("x.size") + F.col("y.size")) * (100 - percent)


def _close_pairs(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sketches are close."""
    return (pairs.join(sketched.alias("x"), F.col("a") == F.col("x.node"))
            .join(sketched.alias("y"), F.col("b") == F.col("y.node")).where(_close(percent)).select("a", "b"))


def _sketch(n: int, percent: int):
    def compute(texts: Texts, _rows: pa.RecordBatch) -> list:
        elements, set_of = _shingles(texts, n)
        sizes = np.bincount(set_of, minlength=len(texts))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements))])
        first = np.searchsorted(set_of, np.arange(len(texts) + 1))
        keys = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)
        signatures, owners, fewest = _signatures(elements, set_of, sizes, percent)
        order = np.argsort(owners, kind="stable")
        offsets = np.searchsorted(owners[order], np.arange(len(texts) + 1))
        return [sizes, keys, fewest, lists(signatures[order].view(np.int64), offsets)]

    return compute


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``linked`` for each pair ``a``, ``b``, and ``new``: the elements of a that b lacks.

    Sets are larger than texts, so only those that occur in a pair are shuffled.
    """
    pairs = key_table(pairs.select("a", "b"))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = (sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
             .join(pairs.select("b"), "b", "left_semi"))

    def compare(batches):
        for batch in batches:
            x, y = (batch.column(name) for name in ("left", "right"))
            linked, new = [], []
            for i in range(batch.num_rows):
                p, q = x[i].values.to_numpy(), y[i].values.to_numpy()
                new.append(np.setdiff1d(p, q, assume_unique=True))
                both = len(p) - len(new[-1])
                linked.append(100 * both >= percent * (len(p) + len(q) - both))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["a", "b"]).columns, pa.array(linked, type=pa.bool_()),
                 pa.array(new, type=pa.list_(pa.int64()))], names=["a", "b", "linked", "new"])

    return map_in_small_batches(
        left.join(pairs, "a").join(right, "b").select("a", "b", "left", "right"),
        compare, "a long, b long, linked boolean, new array<long>")


def _met_around_centres(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of one centre that can only be similar by elements it lacks, once for each element both give.

    The larger set must have ``percent`` % of its elements in common with the smaller one, and the smaller one more of
    its own. What the centre does not account for is due from the elements it lacks. If n of them are due, one of
    these is among all but the last n - 1, so the last ones are not given. The most common come last: a passage that
    many texts quote is given by none of them, unless it makes up most of the text. ``fewest`` is the number of given
    elements that a similar pair has in common.
    """
    holders = F.count("*").over(Window.partitionBy("centre", "element"))
    shared = (members.select("node", "centre", F.explode("new").alias("element")).withColumn("holders", holders)
              .where("holders > 1").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("holders", "element"))).alias("shared")))
    known = materialize(members.select("node", "size", "centre", "component", "inside").join(shared, "node"), "shared-elements")

    def given(common: Column) -> DataFrame:
        due = F.greatest(F.ceil(common) - F.col("inside"), F.lit(1)).cast("int")
        return (known.withColumn("due", due).where(F.size("shared") >= F.col("due"))
                .withColumn("element", F.explode(F.slice("shared.element", 1, F.size("shared") - F.col("due") + 1)))
                .drop("shared"))

    smaller = given(2 * percent * F.col("size") / (100 + percent)).alias("x")
    larger = given(percent * F.col("size") / 100).alias("y")
    fewest = (F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
              - F.least("x.inside", "y.inside"))
    return smaller.join(
        larger, (F.col("x.centre") == F.col("y.centre")) & (F.col("x.element") == F.col("y.element"))
        & (F.struct("x.size", "x.node") < F.struct("y.size", "y.node"))
        & (F.col("x.component") != F.col("y.component")) & (fewest > 0)
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"),
             (fewest - F.greatest("x.due", "y.due") + 1).alias("fewest"))


def similar_groups(docs: DataFrame, percent: int = 75, shingle: int = 5, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """The id of every document, ``n_shingles``, and ``component_id``: the smallest id reachable by links.

    Two documents link when their sets of ``shingle``-word runs have a Jaccard
    similarity of at least ``percent`` %. A text of fewer words is one shingle.
    Null, empty and blank texts have none and link with nothing. Rows with a
    null id take part; a group of only such rows has a null component.
    """
    return _groups(docs, percent, shingle, doc_id, text).drop("row_key")


def _groups(docs: DataFrame, percent: int = 75, shingle: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The same, with ``row_key``, which is equal for rows of equal id and text."""
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.xxhash64(doc_id, text).alias("row_key"))
    sketches = materialize(with_text_columns(
        keyed, "text", ["doc_id", "row_key"],
        [pa.field("n_shingles", pa.int64()), pa.field("node", pa.int64()), pa.field("fewest", pa.int64()),
         pa.field("signatures", pa.list_(pa.int64()))], _sketch(shingle, percent)), "set-signatures")

    # Equal sets are one node. Only signatures that different nodes share matter.
    same = Window.partitionBy("signature")
    given = materialize(
        sketches.select("node", F.explode("signatures").alias("signature"))
        .select("node", "signature", F.min("node").over(same).alias("low"), F.max("node").over(same).alias("high"),
                F.count("*").over(same).alias("holders"))
        .where("low <> high").select("signature", "node", "holders").distinct(), "shared-signatures")
    sets = sketches.groupBy("node").agg(F.first("fewest").alias("fewest"), F.first("n_shingles").alias("size"),
                                        F.min("row_key").alias("row_key"))
    support = materialize(given.groupBy("node").agg(F.count("*").alias("support"), F.sum("holders").alias("weight"))
                          .join(sets, "node")
                          .where("support >= fewest"), "support")
    given = materialize(given.select("node", "signature").join(support.select("node", "weight"), "node"), "candidates")

    rows = key_table(support.select("node", "row_key"))
    sets = materialize(with_text_columns(
        keyed.join(rows, "row_key").dropDuplicates(["node"]), "text", ["node"],
        [pa.field("shingles", pa.list_(pa.int64())), pa.field("parity", pa.list_(pa.int64()))],
        _whole_sets(shingle)), "sets")

    # Every set is compared with the centre it shares most signatures with.
    centres = given.groupBy("signature").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    stars = (given.join(centres, "signature").groupBy("node", "centre").agg(F.count("*").alias("shared"))
             .groupBy("node").agg(F.max(F.struct("shared", "centre"))["centre"].alias("centre")))
    stars = materialize(stars, "stars")
    compared = materialize(_compared(
        stars.where("node <> centre").select(F.col("node").alias("a"), F.col("centre").alias("b")), sets, percent),
        "compared")
    links = compared.where("linked").select("a", "b")
    sketched = materialize(support.select("node", "size").join(sets.select("node", "parity"), "node"), "sketches")

    # Further rounds draw a centre for each signature that holds sets still apart, until that links hardly any more.
    # It comes from the largest group under the signature, so that only the sets outside that group are compared.
    few = support.count() / 1000
    for turn in count(1):
        parts = components(links)
        # The groups so far stand for all their links, and take fewer rounds to join with others.
        links = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a <> b")
        held = given.select("node", "signature").join(parts, "node", "left").withColumn(
            "component", F.coalesce("component", "node")).repartition("signature")
        drawn = F.max(F.struct(F.xxhash64("node", F.lit(turn)), F.col("node")))["node"]
        largest = F.max(F.struct("holders", "b", "component"))
        apart = (held.groupBy("signature", "component").agg(F.count("*").alias("holders"), drawn.alias("b"))
                 .groupBy("signature").agg(F.count("*").alias("groups"), largest.alias("centre")).where("groups > 1")
                 .select("signature", F.col("centre.b").alias("b"), F.col("centre.component").alias("other")))
        apart = materialize(held.join(apart, "signature"), "apart")
        # A set is compared with the one it meets under most signatures. Passages that many texts quote bring each of
        # them together with many others, of which few are similar.
        near = (apart.where("component <> other").groupBy(F.col("node").alias("a"), "b").agg(F.count("*").alias("shared"))
                .groupBy("a").agg(F.max(F.struct(F.col("shared"), F.xxhash64("b", F.lit(turn)), F.col("b")))["b"].alias("b")))
        found = materialize(_compared(_close_pairs(near, sketched, percent), sets, percent).where("linked").select("a", "b"),
                            "found-links")
        links = links.union(found)
        if found.count() <= few:
            break

    # Sets still apart are compared pair by pair, if they can be similar at all.
    # ``inside`` is what a set has in common with its centre.
    members = materialize(
        support.join(stars, "node").join(compared.select(F.col("a").alias("node"), "new"), "node", "left")
        .join(parts, "node", "left")
        .select("node", "fewest", "size", "centre", "new", F.coalesce("component", "node").alias("component"),
                (F.col("size") - F.coalesce(F.size("new"), F.lit(0))).alias("inside")), "members")
    given = materialize(apart.select("node", "signature").join(
        members.drop("new").join(sets.select("node", "parity"), "node"), "node"), "still-apart")
    needed = F.ceil(percent * (F.col("x.size") + F.col("y.size")) / (100 + percent))
    most_inside = F.least("x.inside", "y.inside")
    differ = (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
    pair = [F.col("x.node").alias("a"), F.col("y.node").alias("b")]
    by_signature = (
        given.alias("x").join(given.alias("y"), (F.col("x.signature") == F.col("y.signature")) & differ & (
            (F.col("x.centre") != F.col("y.centre")) | (most_inside >= needed)) & _close(percent))
        .groupBy(*pair).agg(F.count("*").alias("shared"), F.first(F.least("x.fewest", "y.fewest")).alias("fewest"))
        .where("shared >= fewest").select("a", "b"))
    by_element = (_met_around_centres(members, percent).groupBy("a", "b")
                  .agg(F.count("*").alias("shared"), F.first("fewest").alias("fewest"))
                  .where("shared >= fewest").select("a", "b"))
    pairs = materialize(_close_pairs(by_signature.union(by_element).distinct(), sketched, percent), "close-pairs")
    links = links.union(materialize(_compared(pairs, sets, percent).where("linked").select("a", "b"), "linked"))

    grouped = sketches.join(components(links), "node", "left").withColumn(
        "component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")))
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "component", "left")
            .select("row_key", "doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Documents without words are in no group and stay, as do rows with a null
    id. Rows that share the smallest id of a group stay together. If an id
    occurs with several texts, each is judged on its own.
    """
    rest = key_table(_groups(docs).where(F.col("doc_id") > F.col("component_id")).select("row_key").distinct())
    return docs.join(rest, F.xxhash64(docs["doc_id"], docs["text"]) == rest["row_key"], "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_groups(read_table(spark, folder, "documents"))
