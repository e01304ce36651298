"""Factor models: exact retrieval, fold-in, ALS properties on planted ratings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS

from reelrank.operators import retrieval
from reelrank.operators.factors import fold_in_users, usable_factors
from reelrank.operators.ratings import split_frames
from reelrank.operators.retrieval import top_k_by_dot


def brute_top_k(q, items, excl, k, decimals=6):
    out = {}
    for qid, qv in q.items():
        scored = [(-round(float(np.dot(qv, iv)), decimals), iid) for iid, iv in items.items()
                  if (qid, iid) not in excl]
        out[qid] = [(iid, -s) for s, iid in sorted(scored)[:k]]
    return out


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_blocked_top_k_matches_brute_force(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        check_blocked_top_k(spark)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def check_blocked_top_k(spark):
    rng = np.random.default_rng(7)
    q = {int(i): rng.integers(-2, 3, size=4).astype(float) for i in range(37)}   # small ints: many ties
    items = {int(i) * 3: rng.integers(-2, 3, size=4).astype(float) for i in range(53)}
    excl = {(qid, iid) for qid in q for iid in items if rng.random() < 0.2}
    qdf = spark.createDataFrame([(k, v.tolist()) for k, v in q.items()], "qid bigint, vec array<double>")
    idf = spark.createDataFrame([(k, v.tolist()) for k, v in items.items()], "item_id bigint, vec array<double>")
    edf = spark.createDataFrame(list(excl), "qid bigint, item_id bigint")
    got = {}
    for r in top_k_by_dot(qdf, idf, edf, k=6, query_block=8, item_block=10).collect():
        got.setdefault(r.qid, []).append((r.position, r.item_id, r.score))
    want = brute_top_k(q, items, excl, 6)
    for qid in q:
        assert [(i, s) for _, i, s in sorted(got[qid])] == want[qid]


def test_cell_finds_the_best_items_in_many_steps(monkeypatch):
    monkeypatch.setattr(retrieval, "SCORED_AT_ONCE", (4, 8))
    rng = np.random.default_rng(5)
    q = {i: rng.integers(-2, 3, size=3).astype(float) for i in range(15)}
    items = {i * 3: rng.integers(-2, 3, size=3) * rng.choice([0.1, 1.0, 4.0]) for i in range(70)}
    k = {i: (0, 2, 5, 30, 100)[i % 5] for i in q}
    excl = [(a, b) for a in q for b in items if rng.random() < 0.3]
    queries = pd.DataFrame({"ids": [list(q)] + [None] * len(excl), "flat": [np.concatenate(list(q.values()))] + [None] * len(excl),
                            "ks": [list(k.values())] + [None] * len(excl), "qid": [None] + [a for a, _ in excl],
                            "excl_item": [None] + [b for _, b in excl]})
    packed = pd.DataFrame({"ids": [list(items)], "flat": [np.concatenate(list(items.values()))]})
    found = retrieval._cell_top_k(queries, packed)
    for a in q:
        mine = found[found["qid"] == a].sort_values(["score", "item_id"], ascending=[False, True])
        assert list(zip(mine["item_id"], mine["score"])) == brute_top_k({a: q[a]}, items, set(excl), k[a])[a]


def test_tables_are_copied_to_few_blocks():
    users, movies = 6_000_000, 500_000
    query_blocks, item_blocks = retrieval.block_counts(users, movies, cores=12)
    assert item_blocks * users + query_blocks * movies < 10 * (users + movies)


def test_fold_in_solves_the_ridge_system(spark):
    rng = np.random.default_rng(3)
    vecs = {i: rng.normal(size=8) for i in range(20)}
    factors = spark.createDataFrame([(i, v.tolist()) for i, v in vecs.items()], "id bigint, vec array<double>")
    picks = {1: [0, 3, 5], 2: [7], 3: list(range(20))}
    matches = spark.createDataFrame([(r, m) for r, ms in picks.items() for m in ms],
                                    "request_id bigint, movie_id bigint").repartition(4)
    got = {r.request_id: (r.n_seeds, np.array(r.factors)) for r in fold_in_users(matches, factors, 0.05).collect()}
    for rid, ms in picks.items():
        y = np.stack([vecs[m] for m in ms])
        x = np.linalg.solve(y.T @ y + 0.05 * len(ms) * np.eye(8), y.T @ np.full(len(ms), 5.0))
        assert got[rid][0] == len(ms)
        assert np.allclose(got[rid][1], x, rtol=1e-9, atol=1e-12)


def test_usable_factors_reject_bad_vectors(spark):
    rows = [(1, [1.0] * 64, 0), (2, None, 0), (3, [1.0] * 63, 0), (4, [1.0] * 63 + [None], 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    assert [r.id for r in usable_factors(df).collect()] == [1]


@pytest.fixture(scope="module")
def planted(spark):
    # Users 0-59 rate items 0-39: 5.0 for equal parity, else 1.0 (a rank-2 matrix).
    rows = [(u, i, 5.0 if u % 2 == i % 2 else 1.0) for u in range(60) for i in range(40)]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


def test_planted_split_sizes(planted):
    s = split_frames(planted)
    assert [s[n].count() for n in ("train", "validation", "test")] == [1432, 498, 470]
