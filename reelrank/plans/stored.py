"""Jobs on a stored factor model (no training): scoring, errors, ranking, fold-in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalog import DEFAULT_K, first_with_same_text, in_catalog, match_titles, with_titles
from reelrank.operators.factors import (fold_in_users, predict, recommend_from_vectors,
                                        similar_by_cosine)
from reelrank.operators.ratings import split_ratings, usable_ratings

RELEVANT_RATING = 4.0


def predict_ratings(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    rows = usable_ratings(ratings).select("user_id", "movie_id", "rating")
    return predict(rows, factors, factors)


def recommend_for_users_stored(ratings: DataFrame, movies: DataFrame, factors: DataFrame,
                               k: int = 10) -> DataFrame:
    """Top-k catalog movies per known user, excluding every movie they rated."""
    users = (ratings.select(F.col("user_id").alias("id")).distinct()
             .join(factors, "id").select(F.col("id").alias("qid"), "vec"))
    items = in_catalog(factors, movies)
    # most rated pairs have a side without factors and exclude nothing
    seen = (ratings.select(F.col("user_id").alias("qid"), F.col("movie_id").alias("item_id"))
            .join(users.select("qid"), "qid", "left_semi")
            .join(items.select(F.col("id").alias("item_id")), "item_id", "left_semi").distinct())
    ranked = recommend_from_vectors(users, items, seen, k)
    return ranked.select(F.col("qid").alias("user_id"), "position",
                         F.col("item_id").alias("movie_id"), "score")


def similar_movies_by_factors(movies: DataFrame, factors: DataFrame, k: int = 10) -> DataFrame:
    items = in_catalog(factors, movies)
    return similar_by_cosine(items, k).select(
        F.col("qid").alias("movie_id"), "position", F.col("item_id").alias("neighbor_id"),
        F.col("score").alias("cosine"))


def fold_in_user_factors(movies: DataFrame, requests: DataFrame, factors: DataFrame,
                         reg: float = 0.05) -> DataFrame:
    """A new user's factors per request; requests for the same text have the same seeds and are solved once."""
    firsts = first_with_same_text(requests)
    distinct = requests.join(firsts.select(F.col("first_id").alias("request_id")).distinct(), "request_id", "left_semi")
    solved = fold_in_users(match_titles(movies, distinct), factors, reg)
    return (firsts.join(solved.withColumnRenamed("request_id", "first_id"), "first_id")
            .select("request_id", "n_seeds", "factors"))


def recommend_with_fold_in(movies: DataFrame, requests: DataFrame, factors: DataFrame,
                           reg: float = 0.05, default_k: int = DEFAULT_K) -> DataFrame:
    """Top-k movies for each request's folded-in user vector, matches excluded."""
    k = F.coalesce(F.col("k"), F.lit(default_k))
    # requests for the same text get the same list: rank it once, as far as any of them asks
    asks = requests.where(k >= 1).select("request_id", "query", k.alias("k"))
    asks = asks.join(first_with_same_text(asks), "request_id").select("request_id", "first_id", "query", "k").checkpoint()
    longest = asks.groupBy("first_id").agg(F.max("k").alias("k"), F.min_by("query", "request_id").alias("query"))
    matches = match_titles(movies, longest.withColumnRenamed("first_id", "request_id")).select("request_id", "movie_id")
    x = fold_in_users(matches, factors, reg)
    queries = (longest.join(x.withColumnRenamed("request_id", "first_id"), "first_id")
               .select(F.col("first_id").alias("qid"), F.col("factors").alias("vec"), "k"))
    items = in_catalog(factors, movies)
    exclude = matches.select(F.col("request_id").alias("qid"), F.col("movie_id").alias("item_id"))
    ranked = recommend_from_vectors(queries, items, exclude)
    answers = (asks.select("request_id", "k", F.col("first_id").alias("qid")).join(ranked, "qid")
               .where(F.col("position") <= F.col("k"))
               .select("request_id", "position", F.col("item_id").alias("movie_id"), "score"))
    return with_titles(answers, movies)


def ranking_metrics(ratings: DataFrame, movies: DataFrame, factors: DataFrame,
                    k: int = 10, relevant_rating: float = RELEVANT_RATING) -> DataFrame:
    """Precision, recall and NDCG at k per user on the test split."""
    labelled = split_ratings(ratings)
    ranked_set = in_catalog(factors, movies)
    relevant = (labelled.where((F.col("split") == "test") & (F.col("rating") >= relevant_rating))
                .select("user_id", "movie_id").distinct()
                .join(ranked_set.select(F.col("id").alias("movie_id")), "movie_id", "left_semi"))
    rel_counts = relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("relevant"))
    users = (rel_counts.join(factors.select(F.col("id").alias("user_id"), "vec"), "user_id")
             .select(F.col("user_id").alias("qid"), "vec"))
    train_seen = (labelled.where(F.col("split") == "train")
                  .select(F.col("user_id").alias("qid"), F.col("movie_id").alias("item_id")).distinct()
                  .join(users.select("qid"), "qid", "left_semi"))
    top = recommend_from_vectors(users, ranked_set, train_seen, k, decimals=None)
    hits = (top.select(F.col("qid").alias("user_id"), F.col("item_id").alias("movie_id"), "position")
            .join(relevant, ["user_id", "movie_id"])
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.sum(F.lit(1.0) / F.log2(F.col("position") + 1)).alias("dcg")))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.lit(k), F.col("relevant"))),
                        F.lit(0.0), lambda acc, p: acc + F.lit(1.0) / F.log2(p + 1))
    out = (rel_counts.join(users.select(F.col("qid").alias("user_id")), "user_id", "left_semi")
           .join(hits, "user_id", "left")
           .select("user_id", "relevant", F.coalesce("hits", F.lit(0)).alias("hits"),
                   F.coalesce("dcg", F.lit(0.0)).alias("dcg"), ideal.alias("idcg")))
    return out.select("user_id", "relevant", "hits",
                      (F.col("hits") / F.lit(float(k))).alias("precision_at_10"),
                      (F.col("hits") / F.col("relevant")).alias("recall_at_10"),
                      (F.col("dcg") / F.col("idcg")).alias("ndcg_at_10"))

