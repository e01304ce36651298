"""Scoring with stored factor tables: predictions, errors, fold-in, ranking.

A factor table is ``(id, vec)``; one table may serve both users and movies.
Predictions are equi-joins on the ids followed by an array dot product, all
JVM-side. Ranking every movie for a user goes through the blocked top-k in
``operators.retrieval``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.vectors import dot, norm, prefix, usable_vector
from reelrank.operators.retrieval import top_k_by_dot

STORED_DIMS = 64
GRAMS_AT_ONCE = 1000  # Gram matrices that a task holds before it passes them on


def usable_factors(embeddings: DataFrame, dims: int = STORED_DIMS) -> DataFrame:
    """(id, vec) for vectors that are non-null, ``dims`` long, without null elements."""
    return (embeddings.where(usable_vector(F.col("embedding"), dims))
            .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec")))


def predict(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
            dims: int | None = None) -> DataFrame:
    """Pairs plus ``prediction`` (dot product in double); pairs without factors drop.

    ``dims`` truncates both vectors to their first ``dims`` elements.
    """
    uf = user_factors.select(F.col("id").alias("user_id"), F.col("vec").alias("u_vec"))
    itf = item_factors.select(F.col("id").alias("movie_id"), F.col("vec").alias("i_vec"))
    u, i = F.col("u_vec"), F.col("i_vec")
    if dims is not None:
        u, i = prefix(u, dims), prefix(i, dims)
    return (pairs.join(uf, "user_id").join(itf, "movie_id")
            .select(*pairs.columns, dot(u, i).alias("prediction")))


def rmse_of(predictions: DataFrame) -> DataFrame:
    """scored_pairs and rmse (null when there are none) of predicted rows."""
    err = F.pow(F.col("prediction") - F.col("rating"), 2)
    return predictions.agg(F.count(F.lit(1)).alias("scored_pairs"),
                           F.sqrt(F.avg(err)).alias("rmse"))


def rmse_by_split(split_rows: DataFrame, factors: DataFrame) -> DataFrame:
    """Rows, scored pairs and RMSE per split and for all usable rows together."""
    scored = predict(split_rows, factors, factors)
    err = F.pow(F.col("prediction") - F.col("rating"), 2)
    per_split = scored.groupBy("split").agg(F.count(F.lit(1)).alias("scored_pairs"),
                                            F.sum(err).alias("sse"))
    rows = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    names = split_rows.sparkSession.createDataFrame(
        [("train",), ("validation",), ("test",)], "split string")
    parts = (names.join(rows, "split", "left").join(per_split, "split", "left")
             .select("split", F.coalesce("rows", F.lit(0)).alias("rows"),
                     F.coalesce("scored_pairs", F.lit(0)).alias("scored_pairs"), "sse"))
    total = parts.agg(F.lit("all").alias("split"), F.sum("rows").alias("rows"),
                      F.sum("scored_pairs").alias("scored_pairs"), F.sum("sse").alias("sse"))
    both = parts.unionByName(total)
    rmse = F.when(F.col("scored_pairs") > 0, F.sqrt(F.col("sse") / F.col("scored_pairs")))
    return both.select("split", F.col("rows").cast("long"), F.col("scored_pairs").cast("long"),
                       rmse.alias("rmse"))


def best_factor_length(validation: DataFrame, factors: DataFrame,
                       lengths=(8, 16, 32, 64)) -> DataFrame:
    """Validation RMSE with factors truncated to each length; the best is marked.

    Every validation pair is scored once per cell from the same joined row
    (an explode over the few cells), so the factor joins run once.
    """
    spark = validation.sparkSession
    pairs = (validation
             .join(factors.select(F.col("id").alias("user_id"), F.col("vec").alias("u_vec")), "user_id")
             .join(factors.select(F.col("id").alias("movie_id"), F.col("vec").alias("i_vec")), "movie_id"))
    cells = F.array(*[F.struct(F.lit(i).alias("grid_index"), F.lit(d).alias("dims"))
                      for i, d in enumerate(lengths)])
    products = F.zip_with("u_vec", "i_vec", lambda x, y: x.cast("double") * y.cast("double"))
    per_cell = (pairs.select("rating", products.alias("p"), F.explode(cells).alias("c"))
                .select("c.grid_index", "c.dims", "rating",
                        F.aggregate(F.slice("p", 1, F.col("c.dims")), F.lit(0.0),
                                    lambda acc, v: acc + v).alias("prediction"))
                .groupBy("grid_index", "dims")
                .agg(F.count(F.lit(1)).alias("scored_pairs"),
                     F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("rmse")))
    grid = spark.createDataFrame([(i, d) for i, d in enumerate(lengths)], "grid_index int, dims int")
    out = (grid.join(per_cell, ["grid_index", "dims"], "left")
           .select("grid_index", "dims",
                   F.coalesce("scored_pairs", F.lit(0)).cast("long").alias("scored_pairs"), "rmse"))
    return mark_best(out, "grid_index")


def mark_best(cells: DataFrame, index_col: str) -> DataFrame:
    """Add ``is_best``: lowest rmse, lowest index on ties; null/NaN never wins."""
    best = (cells.where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
            .orderBy("rmse", index_col).limit(1).select(F.col(index_col).alias("best_index")))
    return (cells.join(F.broadcast(best), F.col(index_col) == F.col("best_index"), "left")
            .withColumn("is_best", F.col("best_index").isNotNull()).drop("best_index"))


_GRAM_OUT = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("gram", T.ArrayType(T.DoubleType())),
    T.StructField("total", T.ArrayType(T.DoubleType())),
])


def _sums(acc: dict[int, list]) -> pd.DataFrame:
    return pd.DataFrame({"request_id": list(acc), "n": [v[0] for v in acc.values()],
                         "gram": [v[1].ravel() for v in acc.values()],
                         "total": [v[2] for v in acc.values()]})


def _partial_grams(batches):
    acc: dict[int, list] = {}
    for pdf in batches:
        if len(acc) >= GRAMS_AT_ONCE:
            yield _sums(acc)
            acc = {}
        for rid, grp in pdf.groupby("request_id"):
            y = np.stack(grp["vec"].to_numpy()).astype(np.float64)
            cur = acc.get(int(rid))
            if cur is None:
                acc[int(rid)] = [y.shape[0], y.T @ y, y.sum(axis=0)]
            else:
                cur[0] += y.shape[0]
                cur[1] += y.T @ y
                cur[2] += y.sum(axis=0)
    if acc:
        yield _sums(acc)


def fold_in_users(matches: DataFrame, item_factors: DataFrame, reg: float = 0.05,
                  rating: float = 5.0) -> DataFrame:
    """A new user's factors from the movies they rate ``rating``, model unchanged.

    Solves (Y'Y + reg·n·I) x = Y'r per request. Y'Y and Y'r are sums, so a
    request's vectors stream through one task that adds them up (a request
    matching a third of the catalog is never gathered), and the d × d solve
    runs once per request.
    """
    y = (matches.select("request_id", "movie_id")
         .join(item_factors.select(F.col("id").alias("movie_id"), "vec"), "movie_id")
         .select("request_id", "vec").repartition("request_id"))
    partials = y.mapInPandas(_partial_grams, _GRAM_OUT)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        n = int(pdf["n"].sum())
        gram = np.sum([np.asarray(g, dtype=np.float64) for g in pdf["gram"]], axis=0)
        total = np.sum([np.asarray(t, dtype=np.float64) for t in pdf["total"]], axis=0)
        d = total.shape[0]
        x = np.linalg.solve(gram.reshape(d, d) + reg * n * np.eye(d), rating * total)
        return pd.DataFrame({"request_id": [int(pdf["request_id"].iloc[0])], "n_seeds": [n],
                             "factors": [x.tolist()]})

    return partials.groupBy("request_id").applyInPandas(
        solve, "request_id bigint, n_seeds int, factors array<double>")


def recommend_from_vectors(user_vectors: DataFrame, item_factors: DataFrame,
                           exclude: DataFrame | None, k=None, decimals: int | None = 6) -> DataFrame:
    """Top-k items per query vector (qid, vec[, k]) by dot product, then item id."""
    return top_k_by_dot(user_vectors, item_factors.select(F.col("id").alias("item_id"), "vec"),
                        exclude, k, decimals)


def similar_by_cosine(factors: DataFrame, k: int = 10) -> DataFrame:
    """Top-k other ids by cosine of factor vectors (zero vectors left out)."""
    normed = factors.select("id", "vec", norm(F.col("vec")).alias("len")).where(F.col("len") > 0)
    unit = normed.select("id", F.transform("vec", lambda x: x.cast("double") / F.col("len")).alias("vec"))
    queries = unit.select(F.col("id").alias("qid"), "vec")
    self_pairs = unit.select(F.col("id").alias("qid"), F.col("id").alias("item_id"))
    return top_k_by_dot(queries, unit.select(F.col("id").alias("item_id"), "vec"), self_pairs, k)

