"""Ranked search against scores of every document."""

import math
import random
import re
from collections import Counter

import pytest

from reelrank.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k):
    bags = [(doc, Counter(found)) for doc, text in docs if (found := terms(text))]
    n, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    holders = Counter(term for _, bag in bags for term in bag)
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in wanted.items():
        scores = []
        for doc, bag in bags:
            m = 100 - 90 + 90 * sum(bag.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in query if t in bag)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("limits", [(1 << 16, 1 << 22), (40, 300)])
def test_ranking_equals_that_of_all_documents(spark, monkeypatch, limits):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", limits[0])
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", limits[1])
    choose = random.Random(5)
    words = [*"abcdefghij", "été", "ÉTÉ", "x1", "The", "THE"]
    docs = [(i, " ".join(choose.choices(words, k=choose.randrange(1, 12)))) for i in range(200)]
    docs += [(i, "a the a B-c") for i in range(900, 500, -7)]  # copies, more than fit in a result
    docs += [(1000, None), (1001, ""), (1002, "!?"), (None, "a b x1"), (7, "a b x1"), (1003, "a. " * 40_000)]
    items = [(i, " ".join(choose.choices(words, k=6))) for i in range(12)]
    items += [(50, None), (51, "unheard of"), (0, "j x1"), (None, "a b"), (52, "a " * 500)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id bigint, text string, item_id string").repartition(3)
    queries = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id bigint, text string, doc_id int")
    got = sorted((tuple(r) for r in lexical_search.rank_documents(frame, queries).collect()), key=str)
    assert got == ranked(docs, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    for docs, items in ((none, some), (some, none), (none, none)):
        assert lexical_search.rank_documents(docs, items.withColumnRenamed("doc_id", "item_id")).count() == 0
