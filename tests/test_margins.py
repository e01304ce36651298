"""Error margins on planted errors."""

import math

import numpy as np

from reelrank.operators.margins import rmse_with_margin

SCHEMA = "trial int, user_id bigint, rating double, prediction double"


def test_the_interval_holds_the_true_error_as_often_as_stated(spark):
    rng = np.random.default_rng(11)
    trials, users, each = 120, 200, 5
    shift = rng.normal(size=(trials, users, 1))  # a user's errors are alike
    errors = shift + rng.normal(size=(trials, users, each))
    rows = [(t, t * users + u, 3.0, 3.0 + float(e)) for t in range(trials) for u in range(users) for e in errors[t, u]]
    found = rmse_with_margin(spark.createDataFrame(rows, SCHEMA), "trial").collect()
    assert len(found) == trials
    for r in found:
        assert r.scored_pairs == users * each
        assert math.isclose(r.rmse, math.sqrt((errors[r.trial] ** 2).mean()), rel_tol=1e-9)
        assert r.rmse_low < r.rmse < r.rmse_high
    held = sum(r.rmse_low <= math.sqrt(2) <= r.rmse_high for r in found) / trials
    assert 0.87 <= held <= 0.995


def test_odd_rows_and_order(spark):
    rows = [(1, None, 3.0, 4.0), (1, 5, None, 1.0), (1, 5, 2.0, None), (1, 6, 2.0, float("nan")), (2, 7, None, None), (None, 8, 1.0, 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.trial: tuple(r)[1:] for r in rmse_with_margin(df, "trial").collect()}
    assert found == {1: (1, 1.0, 1.0, 1.0), None: (1, 2.0, 2.0, 2.0)}
    assert rmse_with_margin(df.limit(0), "trial").count() == 0
    many = spark.createDataFrame([(1, i % 50, 3.0, 3.0 + i % 3) for i in range(500)], SCHEMA)
    assert rmse_with_margin(many, "trial").collect() == rmse_with_margin(many.repartition(7), "trial").collect()
