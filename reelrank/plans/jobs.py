"""Runnable jobs: each reads the tables under ``base_dir`` and returns a result.

Every job is ``job(spark, base_dir) -> DataFrame``. Jobs whose result is a
table other jobs reuse (clean ratings, weights, factors, recommendations)
write it below the session's shared folder (``spark.checkpoint.dir``) and
return the written table, which also cuts the lineage of the plan behind it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog, co_ratings, feed, ratings as rt, stats, texts, tfidf
from reelrank.operators.als import fit_als as fit_factor_model
from reelrank.operators.factors import best_factor_length as best_length_of
from reelrank.operators.factors import predict as predict_pairs
from reelrank.operators.factors import rmse_by_split as rmse_per_split
from reelrank.operators.factors import usable_factors
from reelrank.operators.margins import rmse_with_margin
from reelrank.plans import collaborative, content, diverse, evaluation, stored, two_stage
from reelrank.session import job_dir
from reelrank.sources.tables import read_table
from reelrank.storage import write_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _write(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, job_dir(df.sparkSession, name))


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return rt.clean_ratings(_t(spark, base_dir, "ratings"), _t(spark, base_dir, "movies"))


def _genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.movie_genres(_t(spark, base_dir, "movies"))


def _factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return usable_factors(_t(spark, base_dir, "embeddings"))


# --- catalog and title search ------------------------------------------------

def match_titles(spark, base_dir):
    return catalog.match_titles(_t(spark, base_dir, "movies"), _t(spark, base_dir, "title_requests"))


def resolve_seed(spark, base_dir):
    return catalog.resolve_seed(_t(spark, base_dir, "movies"), _t(spark, base_dir, "title_requests"))


def validate_requests(spark, base_dir):
    checked = catalog.validate_requests(_t(spark, base_dir, "movies"),
                                        _t(spark, base_dir, "title_requests"))
    return checked.select("request_id", "status", "k_used", "match_count")


def rejected_requests(spark, base_dir):
    """The quarantine of title requests: every rejected request with its reason."""
    return validate_requests(spark, base_dir).where(F.col("status") != "ok")


def title_duplicates(spark, base_dir):
    return catalog.title_duplicates(_t(spark, base_dir, "movies"))


def movie_release_years(spark, base_dir):
    return catalog.movie_release_years(_t(spark, base_dir, "movies"))


def movie_genres(spark, base_dir):
    return _genres(spark, base_dir)


def item_features(spark, base_dir):
    return catalog.item_features(_t(spark, base_dir, "movies"))


# --- content similarity ---------------------------------------------------------

def _features(spark, base_dir):
    return catalog.item_features(_t(spark, base_dir, "movies"))


def catalog_term_counts(spark, base_dir):
    return tfidf.term_counts(_features(spark, base_dir))


def inverse_doc_freq(spark, base_dir):
    docs = _features(spark, base_dir)
    return tfidf.inverse_doc_freq(tfidf.term_counts(docs), docs)


def tfidf_weights(spark, base_dir):
    return _write(tfidf.build_weights(_features(spark, base_dir)), "tfidf_weights")


def top_terms_per_movie(spark, base_dir):
    return tfidf.top_terms(tfidf.build_weights(_features(spark, base_dir)))


def similar_movies_all(spark, base_dir):
    return _write(content.similar_movies_all(_t(spark, base_dir, "movies")), "similar_movies_all")


def recommend_similar(spark, base_dir):
    recs = content.recommend_similar(_t(spark, base_dir, "movies"), _t(spark, base_dir, "title_requests"))
    return _write(recs, "recommend_similar")


def recommend_similar_by_overview(spark, base_dir):
    current = texts.latest_movie_texts(_t(spark, base_dir, "movie_texts"))
    return content.recommend_similar_by_text(_t(spark, base_dir, "movies"), current,
                                             _t(spark, base_dir, "title_requests"))


def recommend_similar_by_keywords(spark, base_dir):
    current = texts.latest_movie_texts(_t(spark, base_dir, "movie_texts"))
    return content.recommend_similar_by_text(_t(spark, base_dir, "movies"), current,
                                             _t(spark, base_dir, "title_requests"), "keywords")


def recommend_similar_by_tags(spark, base_dir):
    return content.recommend_similar_by_tags(_t(spark, base_dir, "movies"), _t(spark, base_dir, "tags"),
                                             _t(spark, base_dir, "title_requests"))


def approx_similar_movies(spark, base_dir):
    return content.approx_similar_movies(_t(spark, base_dir, "movies"))


def recommend_diverse(spark, base_dir):
    """Content recommendations that don't repeat each other."""
    return diverse.recommend_diverse(_t(spark, base_dir, "movies"), _t(spark, base_dir, "title_requests"))


# --- texts and tags ----------------------------------------------------------------

def latest_movie_texts(spark, base_dir):
    return _write(texts.latest_movie_texts(_t(spark, base_dir, "movie_texts")), "latest_movie_texts")


def duplicate_overviews(spark, base_dir):
    return texts.duplicate_overviews(texts.latest_movie_texts(_t(spark, base_dir, "movie_texts")))


def near_duplicate_overviews(spark, base_dir):
    return texts.near_duplicate_overviews(texts.latest_movie_texts(_t(spark, base_dir, "movie_texts")))


def tag_counts(spark, base_dir):
    return texts.tag_counts(_t(spark, base_dir, "tags"))


# --- catalog feed ------------------------------------------------------------------

def _records(spark, base_dir):
    return feed.parse_catalog_feed(_t(spark, base_dir, "catalog_feed"))


def parse_catalog_feed(spark, base_dir):
    records, quarantine = _records(spark, base_dir)
    _write(quarantine, "catalog_feed_quarantine")
    return _write(records, "catalog_feed_records")


def catalog_feed_quarantine(spark, base_dir):
    """Feed lines that are not valid records, with the first failing reason."""
    return _records(spark, base_dir)[1]


def upsert_catalog(spark, base_dir):
    records, _ = _records(spark, base_dir)
    return _write(feed.upsert_catalog(_t(spark, base_dir, "movies"), records), "catalog")


def catalog_feed_changes(spark, base_dir):
    records, _ = _records(spark, base_dir)
    return feed.catalog_feed_changes(_t(spark, base_dir, "movies"), records)


def catalog_history(spark, base_dir):
    records, _ = _records(spark, base_dir)
    return _write(feed.catalog_history(_t(spark, base_dir, "movies"), records), "catalog_history")


# --- rating ingestion ----------------------------------------------------------------

def ingest_ratings(spark, base_dir):
    result = rt.ingest(_t(spark, base_dir, "ratings"), _t(spark, base_dir, "movies"))
    checked = _write(result.checked, "ratings_checked")
    done = rt.Ingested(checked)
    _write(done.quarantine, "ratings_quarantine")
    clean = _write(done.clean, "ratings_clean")
    log.info("ratings read %d, quarantined %d, written %d", checked.count(),
             done.quarantine.count(), clean.count())
    return clean


def ratings_quarantine(spark, base_dir):
    """Raw rating rows that fail validation, with the first failing reason."""
    return rt.ingest(_t(spark, base_dir, "ratings"), _t(spark, base_dir, "movies")).quarantine


MERGE_CUTOFF = dt.datetime(2024, 7, 1)


def merge_ratings_increment(spark, base_dir, cutoff: dt.datetime = MERGE_CUTOFF):
    raw = _t(spark, base_dir, "ratings")
    movies = _t(spark, base_dir, "movies")
    before = raw.where(F.col("loaded_at") < F.lit(cutoff))
    after = raw.where(F.col("loaded_at") >= F.lit(cutoff))
    target = _write(rt.clean_ratings(before, movies), "ratings_clean_before_cutoff")
    merged = rt.merge_increment(target, after, movies)
    _write(merged.quarantine, "ratings_increment_quarantine")
    return _write(merged.clean, "ratings_clean_merged")


def unknown_movie_ratings(spark, base_dir):
    return rt.unknown_movie_ratings(_t(spark, base_dir, "ratings"), _t(spark, base_dir, "movies"))


def dense_id_index(spark, base_dir):
    return _write(rt.dense_id_index(_t(spark, base_dir, "ratings")), "dense_id_index")


def sample_ratings(spark, base_dir):
    return rt.sample_ratings(_t(spark, base_dir, "ratings"))


def split_ratings(spark, base_dir):
    return _write(rt.split_ratings(_t(spark, base_dir, "ratings")), "ratings_splits")


def drop_cold_start(spark, base_dir):
    s = rt.split_frames(_t(spark, base_dir, "ratings"))
    return rt.drop_cold_start(s["test"], s["train"])


def cold_start_report(spark, base_dir):
    s = rt.split_frames(_t(spark, base_dir, "ratings"))
    return rt.cold_start_report(s["test"], s["train"])


# --- rating analytics ---------------------------------------------------------------

def movie_rating_stats(spark, base_dir):
    return stats.movie_rating_stats(_clean(spark, base_dir))


def user_genre_affinity(spark, base_dir):
    return stats.user_genre_affinity(_clean(spark, base_dir), _genres(spark, base_dir))


def user_top_genres(spark, base_dir):
    """Taste profiles: what to recommend from when a user's factors are not known yet."""
    return stats.user_top_genres(_clean(spark, base_dir), _genres(spark, base_dir))


def weighted_top_movies(spark, base_dir):
    return stats.weighted_top_movies(_clean(spark, base_dir), _t(spark, base_dir, "movies"))


def genre_stats(spark, base_dir):
    return stats.genre_stats(_clean(spark, base_dir), _genres(spark, base_dir))


def top_movies_per_genre(spark, base_dir):
    return stats.top_movies_per_genre(_clean(spark, base_dir), _genres(spark, base_dir))


def user_activity(spark, base_dir):
    return stats.user_activity(rt.valid_by_pair(_t(spark, base_dir, "ratings"), _t(spark, base_dir, "movies")))


def ratings_sparsity(spark, base_dir):
    raw = _t(spark, base_dir, "ratings")
    movies = _t(spark, base_dir, "movies")
    return stats.ratings_sparsity(raw, rt.clean_ratings(raw, movies), movies)


def rating_histogram(spark, base_dir):
    return stats.rating_histogram(_clean(spark, base_dir))


def monthly_rating_volume(spark, base_dir):
    return stats.monthly_rating_volume(_clean(spark, base_dir))


def rating_sessions(spark, base_dir):
    result = rt.ingest(_t(spark, base_dir, "ratings"), _t(spark, base_dir, "movies"))
    return stats.rating_sessions(result.valid)


def arrival_delay_report(spark, base_dir):
    return stats.arrival_delay_report(_t(spark, base_dir, "ratings"))


def approx_distinct_raters_per_genre(spark, base_dir):
    return stats.approx_distinct_raters_per_genre(_clean(spark, base_dir), _genres(spark, base_dir))


def approx_rating_quantiles(spark, base_dir):
    return stats.approx_rating_quantiles(_clean(spark, base_dir))


# --- stored factor model --------------------------------------------------------------

def predict_ratings(spark, base_dir):
    return stored.predict_ratings(_t(spark, base_dir, "ratings"), _factors(spark, base_dir))


def rmse_by_split(spark, base_dir):
    labelled = rt.split_ratings(_t(spark, base_dir, "ratings"))
    return rmse_per_split(labelled, _factors(spark, base_dir))


def rmse_margins(spark, base_dir):
    labelled = rt.split_ratings(_t(spark, base_dir, "ratings"))
    factors = _factors(spark, base_dir)
    return rmse_with_margin(predict_pairs(labelled, factors, factors), "split")


def best_factor_length(spark, base_dir):
    validation = rt.split_frames(_t(spark, base_dir, "ratings"))["validation"]
    return best_length_of(validation, _factors(spark, base_dir))


def ranking_metrics(spark, base_dir):
    return stored.ranking_metrics(_t(spark, base_dir, "ratings"), _t(spark, base_dir, "movies"),
                                  _factors(spark, base_dir))


def fold_in_user_factors(spark, base_dir):
    return stored.fold_in_user_factors(_t(spark, base_dir, "movies"),
                                       _t(spark, base_dir, "title_requests"), _factors(spark, base_dir))


def recommend_with_fold_in(spark, base_dir):
    recs = stored.recommend_with_fold_in(_t(spark, base_dir, "movies"),
                                         _t(spark, base_dir, "title_requests"), _factors(spark, base_dir))
    return _write(recs, "recommend_with_fold_in")


def recommend_for_users_stored(spark, base_dir):
    recs = stored.recommend_for_users_stored(_t(spark, base_dir, "ratings"),
                                             _t(spark, base_dir, "movies"), _factors(spark, base_dir))
    return _write(recs, "recommend_for_users_stored")


def similar_movies_by_factors(spark, base_dir):
    return stored.similar_movies_by_factors(_t(spark, base_dir, "movies"), _factors(spark, base_dir))


# --- factor model training ---------------------------------------------------------------

def fit_als(spark, base_dir):
    model = fit_factor_model(collaborative.training_rows(_t(spark, base_dir, "ratings")))
    return _write(model.as_table(), "als_factors")


def recommend_collaborative(spark, base_dir):
    result = collaborative.recommend_collaborative(
        _t(spark, base_dir, "movies"), _t(spark, base_dir, "ratings"), _t(spark, base_dir, "title_requests"))
    log.info("collaborative training rows: %d", result.training_rows)
    return _write(result.recommendations, "recommend_collaborative")


def recommend_collaborative_sequential(spark, base_dir):
    recs = collaborative.recommend_collaborative_sequential(
        _t(spark, base_dir, "movies"), _t(spark, base_dir, "ratings"), _t(spark, base_dir, "title_requests"))
    return _write(recs, "recommend_collaborative_sequential")


def grid_search(spark, base_dir):
    s = rt.split_frames(_t(spark, base_dir, "ratings"))
    cells, _ = collaborative.grid_search(s["train"], s["validation"])
    return cells.select("grid_index", "rank", "reg_param", "validation_rmse", "scored_pairs", "is_best")


def tune_and_test(spark, base_dir):
    labelled = _write(rt.split_ratings(_t(spark, base_dir, "ratings")), "ratings_splits")
    splits = {name: labelled.where(F.col("split") == name).drop("split")
              for name in ("train", "validation", "test")}
    report, model = collaborative.tune_and_test(labelled, splits=splits)
    _write(model.as_table(), "tuned_factors")
    return report


def als_test_predictions(spark, base_dir):
    return collaborative.test_predictions(rt.split_frames(_t(spark, base_dir, "ratings")))


def recommend_for_all_users(spark, base_dir):
    recs, model = collaborative.recommend_for_all_users(_t(spark, base_dir, "movies"),
                                                        _t(spark, base_dir, "ratings"))
    _write(model.as_table(), "als_factors")
    return _write(recs, "recommend_for_all_users")


def recommend_users_for_movies(spark, base_dir):
    recs, _ = collaborative.recommend_users_for_movies(_t(spark, base_dir, "movies"),
                                                       _t(spark, base_dir, "ratings"))
    return _write(recs, "recommend_users_for_movies")


def recommend_two_stage(spark, base_dir):
    """Neighbours of liked movies, ranked by predicted rating."""
    recs, _ = two_stage.recommend_two_stage(_t(spark, base_dir, "ratings"), _t(spark, base_dir, "movies"),
                                            similar_movies_all(spark, base_dir))
    return _write(recs, "recommend_two_stage")


def recommend_by_co_ratings(spark, base_dir):
    """Movies that the same people rated like those a user rated; the neighbour table is kept."""
    clean = _write(_clean(spark, base_dir).select("user_id", "movie_id", "rating"), "ratings_current")
    neighbours = _write(co_ratings.co_rating_neighbours(clean), "co_rating_neighbours")
    return _write(co_ratings.recommend_from_neighbours(clean, neighbours), "recommend_by_co_ratings")


# --- experiments -----------------------------------------------------------------------------

def compare_recommenders(spark, base_dir):
    """Which ranks held-out favourites higher: similarity of content, or predicted ratings."""
    return evaluation.compare_recommenders(_t(spark, base_dir, "ratings"), _t(spark, base_dir, "movies"))


def backtest_by_year(spark, base_dir):
    """How well each year's ratings could have been predicted when it began."""
    return evaluation.backtest_by_year(_t(spark, base_dir, "ratings"))
