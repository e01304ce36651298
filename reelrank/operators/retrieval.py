"""Exact top-k retrieval by dot product, in bounded blocks.

Ranking every item for every query is a dense product, so it is done the way
MLlib's recommendForAll does it: queries and items are hashed into blocks, a
(query block, item block) cell meets once in a cogrouped pandas function,
the cell's scores come from matrix products, and each cell keeps its own
top k per query. A final per-query top k over the cells' survivors is exact.
Within a cell the longest items come first: a query is done as soon as no
shorter item can reach the k it has.

Exclusions ("already rated", "the seed's matches") are (query, item) pairs;
each is routed to the single cell holding that item, so no query's exclusion
list is gathered in one place. Cell sizes are bounded by the block sizes,
whatever the data size; only the number of cells grows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.ranking import top_k_per_group

# A block travels as one packed row. Each item block is sent once to every
# query block and the reverse, so large blocks keep the copies of both tables
# few; query blocks are smaller where there would be too few cells to keep all
# cores busy.
QUERY_BLOCK = 131072
LEAST_QUERY_BLOCK = 1024
CELLS_PER_CORE = 3
ITEM_BLOCK = 131072
SCORED_AT_ONCE = (512, 2048)  # queries and items per matrix product; bounds a cell's score matrix
SCORE_DECIMALS = 6
SEED_BLOCK = 4096
DOCUMENT_BLOCK = 8192

_CELL_OUT = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _empty_cell() -> pd.DataFrame:
    return pd.DataFrame({"qid": pd.Series([], dtype="int64"),
                         "item_id": pd.Series([], dtype="int64"),
                         "score": pd.Series([], dtype="float64")})


def _vectors(packed: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and vectors of a packed block, and which are finite: no other has a score."""
    ids = np.asarray(packed["ids"].iloc[0], dtype=np.int64)
    vectors = np.asarray(packed["flat"].iloc[0], dtype=np.float64).reshape(len(ids), -1)
    return ids, vectors, np.isfinite(vectors).all(axis=1)


def _excluded(pairs: pd.DataFrame, q_ids: np.ndarray, i_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of excluded pairs among the cell's queries (ascending) and items."""
    places = []
    for ids, wanted in ((q_ids, pairs["qid"]), (i_ids, pairs["excl_item"])):
        by_id, wanted = np.argsort(ids), wanted.to_numpy(dtype=np.int64)
        at = by_id[np.minimum(np.searchsorted(ids[by_id], wanted), len(ids) - 1)]
        places.append(np.where(ids[at] == wanted, at, -1))
    row, col = np.stack(places)[:, (places[0] >= 0) & (places[1] >= 0)]
    in_order = np.argsort(row, kind="stable")
    return row[in_order], col[in_order]


def _cell_top_k(queries: pd.DataFrame, items: pd.DataFrame,
                decimals: int | None = SCORE_DECIMALS) -> pd.DataFrame:
    """Top k of one cell: a packed query block, a packed item block, exclusion pairs."""
    packed = queries[queries["ids"].notna()]
    if packed.empty or items.empty:
        return _empty_cell()
    q_ids, q_vec, usable = _vectors(packed)
    q_k = np.asarray(packed["ks"].iloc[0], dtype=np.int64)
    by_k = np.argsort(q_k, kind="stable")  # queries scored together ask for about as many items
    by_k = by_k[usable[by_k] & (q_k[by_k] > 0)]
    q_ids, q_vec, q_k = q_ids[by_k], q_vec[by_k], q_k[by_k]
    i_ids, i_vec, usable = _vectors(items)
    length = np.linalg.norm(i_vec, axis=1)
    longest = np.lexsort((i_ids, -length))
    longest = longest[usable[longest]]
    i_ids, i_vec, length = i_ids[longest], i_vec[longest], length[longest]
    if not len(q_ids) or not len(i_ids):
        return _empty_cell()
    ex_row, ex_col = _excluded(queries[queries["ids"].isna()], q_ids, i_ids)
    slack = 0.0 if decimals is None else 10.0 ** -decimals

    found = []
    for first in range(0, len(q_ids), SCORED_AT_ONCE[0]):
        block = slice(first, first + SCORED_AT_ONCE[0])
        k, reach = int(q_k[block].max()), np.linalg.norm(q_vec[block], axis=1)
        a, b = np.searchsorted(ex_row, [first, first + len(reach)])
        least = np.full(len(reach), np.finfo(np.float64).min)  # the k-th best score so far
        row, col, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for start in range(0, len(i_ids), SCORED_AT_ONCE[1]):
            # a score is at most the product of both lengths
            live = np.flatnonzero(reach * length[start] * (1 + 1e-9) + slack >= least)
            if not len(live):
                break
            scores = q_vec[block][live] @ i_vec[start:start + SCORED_AT_ONCE[1]].T
            if decimals is not None:
                scores = np.round(scores, decimals)
            place = np.full(len(reach), -1)
            place[live] = np.arange(len(live))
            ex_live, ex_here = place[ex_row[a:b] - first], ex_col[a:b] - start
            here = (ex_live >= 0) & (ex_here >= 0) & (ex_here < scores.shape[1])
            scores[ex_live[here], ex_here[here]] = -np.inf
            if start == 0 and k < scores.shape[1]:
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            new_row, new_col = np.nonzero(scores >= least[live, None])
            if not len(new_row):
                continue
            row, col, score = (np.concatenate(both) for both in (
                (row, live[new_row]), (col, new_col + start), (score, scores[new_row, new_col])))
            best = np.lexsort((i_ids[col], -score, row))  # ties by id
            position = np.arange(len(row)) - np.searchsorted(row[best], row[best])
            best, position = best[position < k], position[position < k]
            row, col, score = row[best], col[best], score[best]
            least[row[position == k - 1]] = score[position == k - 1]
        if len(row):
            position = np.arange(len(row)) - np.searchsorted(row, row)
            wanted = position < q_k[block][row]
            found.append((q_ids[block][row[wanted]], i_ids[col[wanted]], score[wanted]))
    if not found:
        return _empty_cell()
    return pd.DataFrame(dict(zip(_CELL_OUT.names, map(np.concatenate, zip(*found)))))


def _block(id_col: str, blocks: int):
    """Block of an id, an int: both sides of a cell must hash the same type."""
    return F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(blocks)).cast("int")


def _every_block(blocks: int):
    return F.explode(F.sequence(F.lit(0).cast("int"), F.lit(blocks - 1).cast("int")))


def _pack(rows: DataFrame, id_col: str, block_col: str, blocks: int, *more: str) -> DataFrame:
    """One row per block: its ids, its vectors end to end, and further columns as arrays."""
    row = F.struct(F.col(id_col).cast("long").alias("id"), "vec", *more)
    return (rows.groupBy(_block(id_col, blocks).alias(block_col)).agg(F.collect_list(row).alias("rows"))
            .select(block_col, F.col("rows.id").alias("ids"), F.flatten("rows.vec").alias("flat"),
                    *[F.col(f"rows.{name}").alias(f"{name}s") for name in more]))


def block_counts(n_q: int, n_i: int, cores: int, query_block: int | None = None,
                 item_block: int = ITEM_BLOCK) -> tuple[int, int]:
    """Numbers of query blocks and item blocks; each table is copied as often as the other has blocks."""
    bi = max(1, math.ceil(n_i / item_block))
    if query_block is None:
        even = n_q * bi // (CELLS_PER_CORE * cores)
        query_block = min(max(even, LEAST_QUERY_BLOCK), QUERY_BLOCK)
    return max(1, math.ceil(n_q / query_block)), bi


def top_k_by_dot(queries: DataFrame, items: DataFrame, exclude: DataFrame | None = None,
                 k: int | None = None, decimals: int | None = SCORE_DECIMALS,
                 query_block: int | None = None, item_block: int = ITEM_BLOCK) -> DataFrame:
    """Per query, the top-k items by dot product, ties by item id.

    Scores are rounded to ``decimals`` before ranking (None keeps them exact).

    ``queries``: qid bigint, vec array, and ``k`` int unless ``k`` is given.
    ``items``: item_id bigint, vec array. ``exclude``: qid, item_id pairs
    that must not be returned. Returns qid, position, item_id, score.
    """
    spark = queries.sparkSession
    if k is not None:
        queries = queries.withColumn("k", F.lit(k))
    # both sides are read twice (sizing, then scoring): materialize them once
    queries = queries.select("qid", "vec", F.col("k").cast("int").alias("k")).checkpoint()
    items = items.select("item_id", "vec").checkpoint()
    n_q = queries.count()
    n_i = items.count()
    if n_q == 0 or n_i == 0:
        return spark.createDataFrame([], "qid bigint, position int, item_id bigint, score double")
    bq, bi = block_counts(n_q, n_i, spark.sparkContext.defaultParallelism, query_block, item_block)

    no_pair = [F.lit(None).cast("long").alias("qid"), F.lit(None).cast("long").alias("excl_item")]
    q_rows = _pack(queries, "qid", "qb", bq, "k").select(
        "qb", _every_block(bi).alias("ib"), "ids", "flat", "ks", *no_pair)
    if exclude is not None:  # a pair goes to the one cell that holds its item
        q_rows = q_rows.unionByName(exclude.select(
            _block("qid", bq).alias("qb"), _block("item_id", bi).alias("ib"),
            F.col("qid").cast("long").alias("qid"), F.col("item_id").cast("long").alias("excl_item")),
            allowMissingColumns=True)
    i_rows = _pack(items, "item_id", "ib", bi).select(
        _every_block(bq).alias("qb"), "ib", "ids", "flat")

    cells = (q_rows.groupBy("qb", "ib")
             .cogroup(i_rows.groupBy("qb", "ib"))
             .applyInPandas(lambda q, i: _cell_top_k(q, i, decimals), _CELL_OUT))
    order = [F.desc("score"), F.asc("item_id")]
    if k is not None:
        # a literal limit lets Spark cut each group before the final shuffle
        ranked = top_k_per_group(cells, "qid", int(k), order)
    else:
        ranked = top_k_per_group(cells.join(queries.select("qid", "k"), "qid"), "qid", F.col("k"), order)
    return ranked.select("qid", "position", "item_id", "score")


_NEAREST_OUT = T.StructType([
    T.StructField("seed_movie_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _nearest_in_cell(seeds: pd.DataFrame, documents: pd.DataFrame, *, threshold: float = 0.0) -> pd.DataFrame:
    """The nearest documents of one cell for each of its seeds, from rows of (id, term, weight).

    Documents with a score of 0 or below ``threshold`` are left out.
    """
    terms = pd.Index(seeds["seed_term"].unique())
    at = terms.get_indexer(documents["term"])
    order = np.argsort(at, kind="stable")[np.count_nonzero(at < 0):]  # only the seeds' terms
    ids, place = np.unique(documents["movie_id"].to_numpy()[order], return_inverse=True)
    weight = documents["weight"].to_numpy()[order]
    first = np.searchsorted(at[order], np.arange(len(terms) + 1))

    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for seed, rows in seeds.groupby("seed_movie_id"):
        scores = np.zeros(len(ids))
        for term, seed_weight in zip(terms.get_indexer(rows["seed_term"]), rows["seed_weight"]):
            with_term = slice(first[term], first[term + 1])
            scores[place[with_term]] += seed_weight * weight[with_term]
        scores = np.round(scores, SCORE_DECIMALS)
        near = np.flatnonzero((scores != 0) & (scores >= threshold))
        k = int(rows["k"].iloc[0]) + 1  # the seed may be among them
        if len(near) > k:
            near = near[scores[near] >= np.partition(scores[near], -k)[-k]]
            near = near[np.argsort(-scores[near], kind="stable")[:k]]  # ties by id, as ids are sorted
        found.append((np.full(len(near), seed), ids[near], scores[near]))
    return pd.DataFrame(dict(zip(_NEAREST_OUT.names, map(np.concatenate, zip(*found)))))


def nearest_by_terms(weights: DataFrame, seeds: DataFrame) -> DataFrame:
    """(seed_movie_id, movie_id, score): documents with a positive cosine to each seed, its ``k`` best among them.

    ``weights``: unit-length rows of movie_id, term and weight; ``seeds``: distinct seed_movie_id, and k. Most
    documents share a common term with a seed, so scores are summed and cut to the best within each cell of a
    seed block and a document block, and never travel for all pairs. The seed itself may be returned.
    """
    bs = max(1, math.ceil(seeds.count() / SEED_BLOCK))
    bd = max(1, math.ceil(weights.select("movie_id").distinct().count() / DOCUMENT_BLOCK))
    # Spark takes term tables to be as small as the texts they come from and would broadcast them: ask for a merge join.
    seed_rows = (weights.hint("merge").join(seeds.withColumn("movie_id", F.col("seed_movie_id")), "movie_id")
                 .select(_block("seed_movie_id", bs).alias("sb"), _every_block(bd).alias("db"),
                         "seed_movie_id", "k", F.col("term").alias("seed_term"), F.col("weight").alias("seed_weight")))
    document_rows = weights.select(_every_block(bs).alias("sb"), _block("movie_id", bd).alias("db"),
                                   "movie_id", "term", "weight")
    return (seed_rows.groupBy("sb", "db").cogroup(document_rows.groupBy("sb", "db"))
            .applyInPandas(_nearest_in_cell, _NEAREST_OUT))


def nearest_sharing_terms(weights: DataFrame, shared: DataFrame, k: int, threshold: float,
                          block: int = DOCUMENT_BLOCK) -> DataFrame:
    """(movie_id, neighbor_id, score): the ``k`` nearest of each document among those it shares a key term with.

    ``weights``: unit-length rows of movie_id, term and weight; ``shared``: the key terms of each document, as
    movie_id and term. Only documents with a common key term are compared, over all their terms; pairs below
    ``threshold`` are left out. The documents of a key term meet in cells of at most about ``block`` times ``block``,
    each of which keeps the best of its documents, so what leaves a cell does not grow with its pairs.
    """
    slices = (shared.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select("term", F.ceil(F.col("n") / block).cast("int").alias("slices")))
    # Spark takes term tables to be as small as the texts they come from and would broadcast them: ask for merge joins.
    members = (shared.select("movie_id", "term").hint("merge").join(slices, "term")
               .select("movie_id", F.col("term").alias("key_term"), "slices",
                       F.pmod(F.xxhash64("movie_id"), F.col("slices")).cast("int").alias("slice")))
    rows = weights.hint("merge").join(members, "movie_id")
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    seeds = rows.select(F.col("key_term").alias("key"), F.col("slice").alias("sb"), every.alias("db"), F.col("movie_id").alias("seed_movie_id"),
                        F.lit(k).alias("k"), F.col("term").alias("seed_term"), F.col("weight").alias("seed_weight"))
    documents = rows.select(F.col("key_term").alias("key"), every.alias("sb"), F.col("slice").alias("db"), "movie_id", "term", "weight")
    near = (seeds.groupBy("key", "sb", "db").cogroup(documents.groupBy("key", "sb", "db"))
            .applyInPandas(lambda s, d: _nearest_in_cell(s, d, threshold=threshold), _NEAREST_OUT))
    return (near.where(F.col("seed_movie_id") != F.col("movie_id"))
            .groupBy(F.col("seed_movie_id").alias("movie_id"), F.col("movie_id").alias("neighbor_id"))
            .agg(F.max("score").alias("score")))  # a pair may share several key terms
