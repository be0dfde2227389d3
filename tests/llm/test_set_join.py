import re

import numpy as np
import pytest

from logtide.llm import set_join
from logtide.llm.graph import components
from logtide.llm.set_join import allocate, keep_one_of_each_group, similar_groups, size_bands
from logtide.sources.tables import read_table
from tests.llm.rows import ODD, documents, edited, prose


def _set(text, n=5):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, percent=75):
    """(doc_id, size, component) of every document, from all pairs."""
    sets = [_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        seen = set()
        for x in s:
            seen.update(holders.setdefault(x, []))
            holders[x].append(i)
        for j in seen:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    least = {k: min((x for x in ids if x is not None), default=None) for k, ids in groups.items()}
    return sorted(((doc_id, len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(rows)), key=str)


def _got(docs):
    return sorted(map(tuple, similar_groups(docs).collect()), key=str)


def test_groups_match_a_comparison_of_all_pairs(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        docs = read_table(spark, folder, "documents")
        assert _got(docs) == brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_edited_copies_of_every_length(spark):
    """Copies edited so that many pairs lie close to the threshold, of texts from one word to thousands."""
    rows = [*ODD]
    for i, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 15, 18, 22, 30, 45, 70, 110, 200, 400, 3000] * 3):
        text = prose(i, n)
        rows += [(10_000 * (i + 1) + k, edited(text, k, share)) for k, share in
                 enumerate([0, 0, 0.01, 0.02, 0.03, 0.05, 0.08])]
        rows += [(10_000 * (i + 1) + 50 + k, " ".join(text.split()[k:])) for k in range(1, 4)]
    assert _got(documents(spark, rows)) == brute_force(rows)


def test_a_common_passage_links_nothing(spark):
    passage = prose(1, 60)
    rows = [(i, f"{prose(i + 10, 110)} {passage} {prose(i + 5000, 20)}") for i in range(600)]
    assert _got(documents(spark, rows)) == brute_force(rows)


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 100)
    docs = documents(spark, [(5, text), (3, text), (4, edited(text, 1, 0.01)), (9, prose(2, 100)), (8, None), (7, "")])
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8, 9]
    assert keep_one_of_each_group(docs.limit(0)).collect() == []
    own = prose(3, 100)
    twice = keep_one_of_each_group(documents(spark, [(1, text), (2, edited(text, 1, 0.01)), (2, own)])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in twice) == [(1, text), (2, own)]


def test_similar_sets_lie_in_neighbouring_bands():
    bands = size_bands(75, 5000)
    for size in range(1, 5000):
        band = np.searchsorted(bands, [size, size * 100 // 75], side="right")
        assert band[1] - band[0] <= 1


@pytest.mark.parametrize("size", [1, 3, 5, 9, 40, 700])
def test_allocated_segments_outnumber_the_differences(size):
    segments, doubled = allocate(size, 75)
    assert segments + doubled > set_join._differences(2 * size, 75)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(60, 90)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(51)}, **{i: 60 for i in [*range(60, 90), 100]}}


def test_pairs_do_not_grow_with_the_square_of_a_group(spark, monkeypatch):
    """Copies that differ from the original by about as much as similar texts may, so that most pairs of them are no links."""
    text, tables, write = prose(1, 300), {}, set_join.materialize

    def keep(df, name):
        tables[name] = write(df, name)
        return tables[name]

    monkeypatch.setattr(set_join, "materialize", keep)
    rows = [(0, text), *((i, edited(text, i, 0.025)) for i in range(1, 600))]
    assert _got(documents(spark, rows)) == brute_force(rows)
    assert tables["close-pairs"].count() < len(rows)


def test_a_large_group_is_not_compared_with_every_text_that_quotes_it(spark, monkeypatch):
    """Texts that quote much of a widely copied one are each compared with one copy, not with all."""
    text, tables, close = prose(1, 300), [], set_join._close_pairs

    def keep(pairs, *others):
        tables.append(pairs)
        return close(pairs, *others)

    monkeypatch.setattr(set_join, "_close_pairs", keep)
    quotes = [(1000 + i, " ".join(text.split()[:190]) + " " + prose(i + 10, 100)) for i in range(40)]
    rows = [*((i, edited(text, i, 0.01)) for i in range(400)), *quotes]
    assert _got(documents(spark, rows)) == brute_force(rows)
    assert max(pairs.count() for pairs in tables) < 400


def test_a_passage_that_the_centre_lacks_pairs_no_texts(spark):
    """Sets around one centre that quote the same passage do not meet; those that are similar do."""
    schema = "node long, size long, centre long, component long, inside long, new array<long>"
    quotes = [(i, 150, 0, i, 30, [*range(60), *range(1000 * i, 1000 * i + 60)]) for i in range(1, 300)]
    alike = [(1000 + i, 150, 0, 1000 + i, 30, [*range(60), *range(-55, 0), *range(10**6 + 10 * i, 10**6 + 10 * i + 5)])
             for i in range(2)]
    met = set_join._met_around_centres(spark.createDataFrame(quotes + alike, schema), 75).collect()
    assert {(r["a"], r["b"]) for r in met} == {(1000, 1001)}
    assert len(met) >= met[0]["fewest"]


def test_texts_that_quote_a_passage_are_compared_with_one_other_at_a_time(spark, monkeypatch):
    tables, close = [], set_join._close_pairs

    def keep(pairs, *others):
        tables.append(pairs)
        return close(pairs, *others)

    monkeypatch.setattr(set_join, "_close_pairs", keep)
    passage = prose(1, 80)
    rows = [(i, f"{passage} {prose(i + 10, 50)}") for i in range(400)]
    assert _got(documents(spark, rows)) == brute_force(rows)
    assert max(pairs.count() for pairs in tables) <= len(rows)
