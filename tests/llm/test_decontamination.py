"""Benchmark search against a scan of all windows."""

import pickle
import random
import re

import pytest

from reelrank.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found, longest = words_of(text), set(), set(), (0, None)
    for item, test in items:
        other = words_of(test)
        size = min(len(other), window)
        for i in range(len(other) - size + 1 if other else 0):
            for p in range(len(words) - size + 1):
                if words[p:p + size] == other[i:i + size]:
                    hit.update(range(p, p + size))
                    found.add(str(item))
                    n = size
                    while p + n < len(words) and i + n < len(other) and words[p + n] == other[i + n]:
                        n += 1
                    longest = max(longest, (n, -p), key=lambda x: (x[0], x[1] if x[1] is not None else -10 ** 9))
    return (len(words), len(hit), sorted(found), longest[0], None if longest[1] is None else -longest[1])


@pytest.mark.parametrize("part_bytes", [1 << 25, 300])
def test_search_matches_a_scan(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(dc, "TEST_BYTES", part_bytes)
    rng = random.Random(4)
    vocabulary = ["The", "the", "of", "Ä1", "zoë", "x", "run-on", "42"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 7, 30])))) for i in range(25)]
    items += [(100, items[3][1]), (101, None), (102, ""), (103, "rare")]
    docs = [(1, None), (2, ""), (3, "... !"), (4, "rare"), (4, "rare"), (5, "the, rare. END")]
    for i in range(60):
        text = rng.choices(vocabulary, k=rng.randrange(60))
        if i % 3 == 0:
            text += words_of(rng.choice(items)[1])
        docs.append((10 + i, ", ".join(text)))
    df = spark.createDataFrame([(d, t, -1) for d, t in docs], "doc_id bigint, text string, n_words int")
    test = spark.createDataFrame(items, "item_id bigint, text string")
    found = dc.search_benchmark(df, test, window=6).collect()
    assert len(found) == len(docs)
    for row in found:
        hit = sum(b - a for a, b in zip(row.hits[::2], row.hits[1::2]))
        text = next(t for d, t in docs if d == row.doc_id)
        assert (row.n_words, hit, row.items, row.longest_match, row.longest_at) == brute_force(text, items, 6)
    clean = dc.decontaminate(df, test, window=6)
    assert clean.columns == df.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r.doc_id for r in found if not r.hits)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [tuple(r) for r in dc.search_benchmark(docs, none).collect()] == [(1, "a b c", 3, [], [], 0, None)]
    assert dc.search_benchmark(docs.limit(0), none).count() == 0


def test_an_item_without_an_id(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "e f")], "doc_id bigint, text string")
    test = spark.createDataFrame([(None, "b c"), (7, "c d"), (None, "x")], "item_id bigint, text string")
    found = {r.doc_id: (r.hits, r["items"]) for r in dc.search_benchmark(docs, test, window=2).collect()}
    assert found == {1: ([1, 4], ["7"]), 2: ([], [])}


def test_many_test_items_stay_small():
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(50_000)}" for _ in range(200)) for _ in range(1000)]
    test = dc.TestSuffixes.of(list(range(1000)), texts, 10)
    assert len(pickle.dumps(test)) < 60 * 200_000
