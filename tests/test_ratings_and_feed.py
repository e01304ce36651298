"""Rating ingestion, merging, splitting, sessions and the catalog feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import reelrank.operators.ratings as ratings_module
from reelrank.operators import feed, ratings as rt, stats
from reelrank.operators.catalog import movie_release_years
from reelrank.operators.feed import check_lines

T0 = dt.datetime(2024, 1, 1)
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, loaded_at timestamp"


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame([(1, "A", "Drama"), (2, "B", None), (3, "C", "Comedy|drama")],
                                 "movie_id bigint, title string, genres string")


@pytest.fixture(scope="module")
def raw(spark):
    big = 2 ** 40  # an id beyond 32 bits
    rows = [
        (1, 1, 4.0, ts(0), ts(5)),
        (1, 1, 4.0, ts(0), ts(5)),        # exact copy
        (1, 1, 4.0, ts(0), ts(50)),       # re-delivery
        (1, 1, 2.5, ts(10), ts(60)),      # re-rating wins
        (1, 2, None, ts(0), ts(1)),       # bad_rating
        (1, 2, float("nan"), ts(0), ts(1)),
        (1, 2, 3.7, ts(0), ts(1)),
        (1, 2, 3.0, None, ts(1)),         # no_time
        (1, 2, 3.0, ts(9), ts(1)),        # future_time
        (1, 9, 3.0, ts(0), ts(1)),        # unknown_movie
        (big, 3, 5.0, ts(100), ts(101)),
        (2, 3, 1.0, ts(20), ts(2000)),
        (2, 3, 1.5, ts(20), ts(2000)),    # same times: highest rating wins
    ]
    return spark.createDataFrame(rows, RATING_SCHEMA)


def test_quarantine_reasons_in_order(raw, movies):
    reasons = sorted(r.reason for r in rt.ingest(raw, movies).quarantine.collect())
    assert reasons == ["bad_rating"] * 3 + ["future_time", "no_time", "unknown_movie"]


def test_one_current_row_per_pair(raw, movies):
    clean = {(r.user_id, r.movie_id): r.rating for r in rt.clean_ratings(raw, movies).collect()}
    assert clean == {(1, 1): 2.5, (2 ** 40, 3): 5.0, (2, 3): 1.5}


@pytest.mark.parametrize("cutoff", [0, 6, 55, 3000])
def test_merge_equals_full_ingest_for_any_cutoff(raw, movies, cutoff):
    before = raw.where(F.col("loaded_at") < F.lit(ts(cutoff)))
    after = raw.where(F.col("loaded_at") >= F.lit(ts(cutoff)))
    merged = rt.merge_increment(rt.clean_ratings(before, movies), after, movies).clean
    again = rt.merge_increment(merged, after, movies).clean
    full = rt.clean_ratings(raw, movies)
    assert sorted(merged.collect()) == sorted(full.collect())
    assert sorted(again.collect()) == sorted(full.collect())


def test_dense_index_is_gapless_and_ordered(spark):
    ids = [5, 2 ** 40, 7, 5, 2 ** 33 + 1, -3] + list(range(100, 160))
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = sorted((r.id, r.dense_id) for r in rt.dense_index(df).collect())
    assert got == [(v, n) for n, v in enumerate(sorted(set(ids)))]


def test_split_keeps_pairs_together_and_is_stable(raw):
    labelled = rt.split_ratings(raw).collect()
    by_pair = {}
    for r in labelled:
        by_pair.setdefault((r.user_id, r.movie_id), set()).add(r.split)
    assert all(len(v) == 1 for v in by_pair.values())
    assert sorted(rt.split_ratings(raw.repartition(5)).collect()) == sorted(labelled)


def test_sessions_match_brute_force(spark, movies):
    minutes = [0, 10, 40, 71, 101, 200, 60 * 24 - 5, 60 * 24 + 20, 60 * 24 + 50, 60 * 48 + 20]
    rows = [(7, 1 + n % 3, 3.0, ts(m), ts(m + 1)) for n, m in enumerate(minutes)]
    rows += [(8, 1, 3.0, ts(5), ts(6)), (8, 2, 3.0, ts(5), ts(6))]
    valid = rt.ingest(spark.createDataFrame(rows, RATING_SCHEMA), movies).valid
    got = sorted((r.user_id, r.session_start, r.session_end, r.events) for r in stats.rating_sessions(valid).collect())
    want = []
    for user in (7, 8):
        times = sorted(r[3] for r in rows if r[0] == user)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > dt.timedelta(minutes=30):
                want.append((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((user, start, prev, n))
    assert got == sorted(want)


# Feed lines are made up for the test.
FEED_LINES = [
    "﻿movieId,title,genres",
    "1,Plain Title (1999),Drama",
    '2,"Comma, The (2001)",Comedy|Drama',
    '3,"Say ""Hi"" (2002)",',
    "",
    "movieId,title,genres",
    '4,"Open quote,Drama',
    "5,Too,Many,Fields",
    "6,Too few",
    "x7,Bad Id,Drama",
    " 8 ,NA,",
    "1,Plain Title (1999),Drama|Thriller",
]


@pytest.fixture(scope="module")
def feed_lines(spark):
    rows = [("f1.csv", n + 1, line, T0) for n, line in enumerate(FEED_LINES[:6])]
    rows += [("f2.csv", n + 1, line, ts(60)) for n, line in enumerate(FEED_LINES[6:])]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp")


def test_feed_parsing(feed_lines):
    records, quarantine = feed.parse_catalog_feed(feed_lines)
    got = sorted((r.movie_id, r.title, r.genres) for r in records.collect())
    assert got == [(1, "Plain Title (1999)", "Drama"), (1, "Plain Title (1999)", "Drama|Thriller"),
                   (2, "Comma, The (2001)", "Comedy|Drama"), (3, 'Say "Hi" (2002)', None), (8, "NA", None)]
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_id", "bad_quote", "field_count", "field_count"]


def test_upsert_is_idempotent_and_history_ends_at_upsert(spark, feed_lines):
    movies = spark.createDataFrame([(1, "Plain Title (1999)", "Drama"), (9, "Kept", None)],
                                   "movie_id bigint, title string, genres string")
    records, _ = feed.parse_catalog_feed(feed_lines)
    once = feed.upsert_catalog(movies, records)
    twice = feed.upsert_catalog(once.select("movie_id", "title", "genres"), records)
    assert sorted(r[:3] for r in once.collect()) == sorted(r[:3] for r in twice.collect())
    history = feed.catalog_history(movies, records)
    current = {r.movie_id: (r.title, r.genres) for r in history.where("is_current").collect()}
    assert current == {r.movie_id: (r.title, r.genres) for r in once.collect()}
    versions = sorted((r.version, r.genres) for r in history.where("movie_id = 1").collect())
    assert versions == [(0, "Drama"), (1, "Drama|Thriller")]


def test_distinct_raters_estimate_within_five_percent(spark, small):
    from reelrank.plans import jobs
    exact = {r.genre: r.raters for r in jobs.genre_stats(spark, small).collect()}
    approx = {r.genre: r.raters_estimate for r in jobs.approx_distinct_raters_per_genre(spark, small).collect()}
    assert set(approx) == {g for g, n in exact.items() if n > 0}
    assert all(abs(approx[g] - exact[g]) <= 0.05 * exact[g] for g in approx)


def test_feed_fields_follow_the_quoting_rules(spark):
    long_title = "x" * 100_000
    lines = [  # made-up feed lines with the expected (reason, movie_id, title, genres)
        (',Brivo Glass (2016),Drama', ("bad_id", None)),
        ('"7",Title,Drama', (None, 7, "Title", "Drama")),
        ('8,"",Drama', (None, 8, None, "Drama")),
        ('9,"a ""b"", c",', (None, 9, 'a "b", c', None)),
        (f'10,"{long_title}",Drama', (None, 10, long_title, "Drama")),
        ('11,"open,Drama', ("bad_quote", None)),
        ('12,a"b,Drama', ("bad_quote", None)),
        ('13', ("field_count", None)),
        ("," * 20_000, ("field_count", None)),
        ("", None), ("movieId,title,genres", None), ("\ufeffmovieId,title,genres", None)]
    feed = spark.createDataFrame([("f", n, line) for n, (line, _) in enumerate(lines)],
                                 "file_name string, line_no int, line string").withColumn(
        "received_at", F.current_timestamp())
    got = {r.line_no: r for r in check_lines(feed).collect()}
    for n, (_, want) in enumerate(lines):
        if want is None:
            assert n not in got
        else:
            row = (got[n].reason, got[n].movie_id, got[n].title, got[n].genres)
            assert row[:len(want)] == want


def test_release_year_of_a_title_with_a_line_break(spark):
    df = spark.createDataFrame([(1, "Two\nLines (1999) ")], "movie_id bigint, title string")
    assert [tuple(r) for r in movie_release_years(df).collect()] == [(1, "Two\nLines", 1999)]


def test_tasks_grow_with_the_ratings_and_not_their_size(spark, monkeypatch):
    monkeypatch.setattr(ratings_module, "ROWS_PER_TASK", 10)
    rows = spark.range(95).selectExpr("id user_id", "id % 5 movie_id", "4.0D rating", "timestamp'2024-01-01' rated_at",
                                      "timestamp'2024-01-02' loaded_at")
    clean = ratings_module.clean_ratings(rows, spark.range(5).selectExpr("id movie_id"))
    assert clean.rdd.getNumPartitions() == 10
    assert clean.count() == 95
