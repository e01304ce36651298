"""Near-duplicate groups against all pairs of small sets."""

import random

import numpy as np
import pytest

from reelrank.llm import near_duplicates as nd
from reelrank.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, keys string"


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = [w for w in "".join(c.lower() if c < "\x7f" else c for c in text or "").split()]
        runs = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets[doc] = runs
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and label[a] < label[b] and (
                        100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])):
                    label[b], changed = label[a], True
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10 ** 6)}"
    return words


@pytest.mark.parametrize("block", [512, 16])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_SETS", block)
    rng = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, " \n\t "), (1003, "One"), (1004, "one"), (1005, "one two"),
            (1006, "Ä b c"), (1007, "ä b c")]
    passage = [f"p{i}" for i in range(30)]
    for group in range(12):
        base = [f"g{group}x{rng.randrange(10 ** 6)}" for _ in range(rng.choice([8, 60, 200]))] + passage
        for _ in range(rng.choice([1, 2, 9, 40])):
            rows.append((len(rows), " ".join(edited(rng, base, rng.randrange(5)))))
    rows.append((2000, rows[20][1]))
    df = spark.createDataFrame([(d, t, "clash") for d, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicate_groups(df, 4, 85).collect()}
    assert got == brute_force(rows, 4, 85)


def test_empty_table_and_repeated_rows(spark):
    assert nd.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(3, "a b c d e f", ""), (3, "a b c d e f", ""), (None, "a b c d e f", "")], SCHEMA)
    assert sorted(map(tuple, nd.near_duplicate_groups(twice).collect()), key=str) == [
        (3, 2, 3), (3, 2, 3), (None, 2, None)]


def test_search_of_two_trees_finds_the_links_between_them():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2 ** 62, 50, dtype=np.uint64)
    blocks = [[np.unique(np.concatenate((base[:40 + i % 10], rng.integers(0, 2 ** 62, 3, dtype=np.uint64))))
               for i in range(n)] for n in (1, 70)]
    trees, orders = nd._trees(blocks)
    links = nd.dual_search(trees[0], trees[1], 80, 1)
    flat = [s for b in blocks for s in b]
    order = np.concatenate(orders)
    want = {j for j in range(1, 71) if 100 * len(np.intersect1d(flat[0], flat[j]))
            >= 80 * len(np.union1d(flat[0], flat[j]))}
    assert {int(order[y]) for _, y in links} == want


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 300)] + [(7, 7), (5, 7), (9, 9)]
    got = dict(connected_components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [5, 7, *range(200, 300)]}}
