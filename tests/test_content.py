"""Text functions and content similarity on a small hand-made catalog."""

import math
import unicodedata

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from reelrank.functions.text import ENGLISH_STOP_WORDS, normal_form, terms, tokenize
from reelrank.operators.catalog import ( item_features, match_titles,
                                        resolve_seed, validate_requests)

# A small catalog with duplicated features, a repeated genre, quoting, accents,
# regex characters, a null title and the literal title NA.
CATALOG = [
    (10, "Harbor Lights (1995)", "Adventure|Animation|Comedy"),
    (20, "Harbor Lights 2 (1999)", "Adventure|Animation|Comedy"),
    (30, "Night Shift, The (2001)", "Sci-Fi|Thriller"),
    (40, 'Say "Hi", World (1999)', "Comedy|Comedy|Romance"),
    (50, "Élan (2010)", "Drama|Romance"),
    (60, "C++ (2004)", "(no genres listed)"),
    (70, None, "Adventure|Sci-Fi"),
    (80, "NA", "the a"),
]


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(CATALOG, "movie_id bigint, title string, genres string")


def requests_of(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, query string, k int, choice int")


def test_stop_words_are_the_engines_default(spark):
    assert list(ENGLISH_STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_title_search_never_broadcasts_the_parts_of_all_titles(spark, movies):
    found = match_titles(movies, requests_of(spark, [(1, "harbor", 10, None), (2, "a", 10, None)]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [part" in plan
    assert sorted((r.request_id, r.movie_id) for r in found.collect()) == [(1, 10), (1, 20)] + [
        (2, m) for m, title, _ in CATALOG if title and "a" in title.lower()]


def test_requests_for_the_same_text_keep_their_own_choice(spark, movies):
    asked = requests_of(spark, [(1, "harbor", 10, None), (2, "HARBOR", 10, 2), (3, "harbor", 10, 3), (4, "", 10, 1)])
    seeds = {r.request_id: (r.match_count, r.choice_used, r.seed_movie_id)
             for r in resolve_seed(movies, asked).collect()}
    assert seeds == {1: (2, 1, 10), 2: (2, 2, 20), 3: (2, 3, None)}


def test_tokenizer_keeps_unicode_words_and_splits_on_marks(spark):
    text = "Élan vital, l'été—x 42 a_b " + unicodedata.normalize("NFD", "café")
    row = spark.createDataFrame([(text,)], "t string").select(tokenize(F.col("t")).alias("x")).first()
    assert row.x == ["élan", "vital", "été", "42", "a_b", "cafe"]


def test_terms_drop_stop_words_but_keep_repeats(spark):
    row = spark.createDataFrame([("The drama the drama",)], "t string").select(terms(F.col("t")).alias("x")).first()
    assert row.x == ["drama", "drama"]


def test_normal_form_ignores_case_spacing_and_composition(spark):
    variants = ["  Café   Noir ", "CAFÉ NOIR", unicodedata.normalize("NFD", "café\tnoir")]
    rows = spark.createDataFrame([(v,) for v in variants], "t string").select(normal_form(F.col("t")).alias("n")).collect()
    assert {r.n for r in rows} == {"café noir"}


@pytest.mark.parametrize("query, expected", [
    ("HARBOR", {10, 20}), ("c++ (", {60}), ("ÉLAN", {50}), ('"hi", w', {40}), ("zzz", set()), ("", set()),
    ("na", {80}),
])
def test_match_titles_is_literal_and_case_insensitive(spark, movies, query, expected):
    found = match_titles(movies, requests_of(spark, [(1, query, 10, None)])).collect()
    assert {r.movie_id for r in found} == expected


def test_csv_reader_keeps_quotes_and_na(spark, tmp_path):
    from reelrank.sources.tables import scan_csv
    path = tmp_path / "movies.csv"
    path.write_text('movieId,title,genres\n40,"Say ""Hi"", World (1999)",Comedy|Romance\n'
                    '80,NA,the a\n70,,Adventure\n', encoding="utf-8")
    rows = {r.movieId: (r.title, r.genres) for r in scan_csv(spark, str(path)).collect()}
    assert rows[40] == ('Say "Hi", World (1999)', "Comedy|Romance")
    assert rows[80][0] == "NA"
    assert rows[70][0] is None


def test_csv_files_keep_every_value(spark, tmp_path):
    from reelrank.sources.tables import load_csv_dataset, write_csv
    # titles made up to be hard to quote
    titles = [None, "", " two  spaces ", 'a "quoted", one', "back\\slash\\", "line\nbreak", "return\r\nhere", "\r", '"', "NA",
              "null", "#comment", "Éa 東京", '\\"', "x" * 100_000]
    movies = [(i, title, title) for i, title in enumerate(titles)]
    ratings = [(1, 2, 3.5), (1, 2, 3.5), (None, 1 << 40, None), (7, None, float("nan")), (3, 4, 0.1 + 0.2), (5, 6, -1e-300)]
    write_csv(spark.createDataFrame(movies, "movieId long, title string, genres string").repartition(3), f"{tmp_path}/m")
    write_csv(spark.createDataFrame(ratings, "userId long, movieId long, rating double").repartition(2), f"{tmp_path}/r")
    got_movies, got_ratings = load_csv_dataset(spark, f"{tmp_path}/m", f"{tmp_path}/r")
    assert got_movies.columns == ["movie_id", "title", "genres"]
    assert sorted(tuple(r) for r in got_movies.collect()) == movies
    assert sorted(map(repr, (tuple(r) for r in got_ratings.collect()))) == sorted(map(repr, ratings))
