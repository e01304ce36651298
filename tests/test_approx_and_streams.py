"""Approximate operators against exact answers, and streams across restarts."""

import datetime as dt
import itertools
import random
import uuid

import pytest

from reelrank.operators import stats, texts
from reelrank.sources.tables import SCHEMAS
from reelrank.session import shared_dir

WORDS = [f"w{n}" for n in range(60)]


def shingles(text, size=5):
    words = text.lower().split()
    if len(words) < size:
        return {" ".join(words)}
    return {" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


def test_near_duplicates_recall_and_exact_scores(spark):
    rnd = random.Random(11)
    base = [" ".join(rnd.choice(WORDS) for _ in range(40)) for _ in range(12)]
    docs = list(base)
    docs += [base[0], base[1] + " and one more sentence here", base[2].replace("w", "W"), "short text"]
    docs += [" ".join(base[3].split()[:-1]), "short text"]
    rows = [(n, t) for n, t in enumerate(docs)]
    current = spark.createDataFrame(rows, "movie_id bigint, overview string")
    got = {(r.movie_a, r.movie_b): r.jaccard for r in texts.near_duplicate_overviews(current).collect()}
    want = {}
    for (a, ta), (b, tb) in itertools.combinations(rows, 2):
        sa, sb = shingles(ta), shingles(tb)
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.8:
            want[(a, b)] = j
    assert set(got) <= set(want)
    assert all(abs(got[p] - want[p]) < 1e-12 for p in got)
    strong = [p for p, j in want.items() if j >= 0.9]
    assert sum(p in got for p in strong) >= 0.95 * len(strong)
    assert (0, 12) in got and (15, 17) in got


def test_rating_quantiles_within_rank_error(spark):
    rnd = random.Random(5)
    rows = [(m, rnd.choice([0.5, 1.0, 2.0, 3.5, 4.0, 5.0])) for m in range(4) for _ in range(1 + 150 * m)]
    clean = spark.createDataFrame(rows, "movie_id bigint, rating double")
    for r in stats.approx_rating_quantiles(clean).collect():
        values = sorted(v for m, v in rows if m == r.movie_id)
        n = len(values)
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_rating_quantiles_keep_no_sketches(spark):
    """A sketch for each movie in each task is what fills memory on large tables."""
    clean = spark.createDataFrame([(1, r) for r in (0.5, 1.0, 1.0, 5.0)] + [(2, 3.0)], "movie_id bigint, rating double")
    found = stats.approx_rating_quantiles(clean)
    assert sorted(map(tuple, found.collect())) == [(1, 4, 1.0, 5.0), (2, 1, 3.0, 3.0)]
    assert "percentile" not in found._jdf.queryExecution().optimizedPlan().toString()


def _land(spark, rows, schema_name, parts):
    folder = f"{shared_dir(spark)}/test-landing-{uuid.uuid4().hex}"
    for n, chunk in enumerate(parts):
        spark.createDataFrame([rows[i] for i in chunk], SCHEMAS[schema_name]).coalesce(1) \
            .write.parquet(f"{folder}/batch={n:03d}")
    return folder



@pytest.fixture(scope="module")
def rating_rows():
    rnd = random.Random(2)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for n in range(400):
        rated = t0 + dt.timedelta(minutes=rnd.randint(0, 5000))
        loaded = rated + dt.timedelta(minutes=rnd.choice([1, 5, 3000]))
        rating = rnd.choice([0.5, 3.0, 4.5, 5.0, 3.7, None])
        rows.append((rnd.randint(1, 20), rnd.randint(1, 12), rating, rated, loaded))
    rows += rows[:30]  # exact copies
    return sorted(rows, key=lambda r: r[4])
