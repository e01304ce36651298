"""Near-duplicate embeddings: an exact range join in a metric space.

Vectors of unit length with a cosine of at least c lie within a distance of
r = sqrt(2 - 2c). Each vector belongs to the cell of its nearest pivot. By the
triangle inequality a vector v can have a neighbour in another cell only if it lies
within r of the plane between the two pivots, that is if
(d(v, other)^2 - d(v, own)^2) / (2 d(own, other)) <= r; it is then copied to that
cell. So every vector meets all its neighbours in its own cell, and cells are
joined independently. A large cell is cut into blocks of bounded size, whose pairs
are tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components, smallest_reachable
from reelrank.llm.tables import read_table, stored

PIVOTS = 16
BLOCK = 8192  # vectors of a cell that meet in one task, from each side
ROWS_AT_ONCE = 1024


def _unit(rows, width: int) -> np.ndarray:
    """Vectors as rows of unit length in double precision; short ones end in zeros."""
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    # the largest component first, so that squares neither vanish nor overflow
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _assign(pivots: np.ndarray, radius: float):
    """Per vector its own cell, and those that it is copied to."""
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vec").to_numpy(zero_copy_only=False)
            squares = 2 - 2 * _unit(rows, pivots.shape[1]) @ pivots.T
            own = squares.argmin(axis=1) if len(rows) else np.zeros(0, np.int64)
            excess = (squares - squares[np.arange(len(rows)), own][:, None]) / (2 * between[own])
            near = excess <= radius + 1e-6
            near[np.arange(len(rows)), own] = True
            counts = near.sum(axis=1)
            cells = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32),
                                             pa.array(np.nonzero(near)[1].astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own.astype(np.int32)), cells],
                names=[*batch.schema.names, "own", "cells"])

    return run


def _join_blocks(cosine: float, width: int):
    """Neighbours of a block's own vectors among one block of the cell's vectors."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own, near = np.flatnonzero(rows["is_own"]), np.flatnonzero(rows["is_near"])
        vectors = _unit(rows["vec"].to_numpy(), width)
        single, copies = vectors.astype(np.float32), rows["copies"].to_numpy()
        kind = rows["kind"].to_numpy()
        links, found = np.zeros(len(rows), np.int64), []
        for at in range(0, len(own), ROWS_AT_ONCE):
            some = own[at:at + ROWS_AT_ONCE]
            rough = single[some] @ single[near].T >= cosine - 1e-4
            a, b = np.flatnonzero(rough.any(axis=1)), np.flatnonzero(rough.any(axis=0))
            x, y = np.nonzero(vectors[some[a]] @ vectors[near[b]].T >= cosine)
            x, y = some[a[x]], near[b[y]]
            other = kind[x] != kind[y]
            x, y = x[other], y[other]
            np.add.at(links, x, copies[y])
            label = smallest_reachable(len(rows), x, y)  # a few links that connect as all do
            linked = np.flatnonzero(label != np.arange(len(rows)))
            found.append((linked, label[linked]))
        a = np.concatenate([x for x, _ in found] or [np.zeros(0, np.int64)])
        b = np.concatenate([y for _, y in found] or [np.zeros(0, np.int64)])
        rep = rows["rep"].to_numpy()
        counted = np.flatnonzero(links)
        return pd.concat([
            pd.DataFrame({"kind": kind[counted], "links": links[counted], "a": rep[counted], "b": rep[counted]}),
            pd.DataFrame({"kind": kind[a], "links": 0, "a": rep[a], "b": rep[b]})])

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, pivots: int = PIVOTS) -> DataFrame:
    """Vectors linked by a cosine of at least ``cosine``, computed in double precision.

    ``vectors``: vec_id bigint and embedding, an array of numbers; other columns are
    not read. Returns a row for each row: ``(vec_id, n_links, component_id, kept)`` with
    the number of other vectors linked directly, the smallest vec_id reachable by
    links, and whether that is the vector itself. Vectors that are null, empty or zero,
    or hold a null, NaN or infinite component, link with nothing, as do rows without a
    vec_id. Vectors of unequal length compare as if the shorter ended in zeros. Equal
    vectors are joined once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    vec = F.col("embedding").cast("array<double>")
    infinite = float("inf")
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.exists("vec", lambda x: x != 0)
        & F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite)), F.lit(False))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vec.alias("vec"))
            .select("vec_id", "vec", usable.alias("usable"), F.xxhash64("vec").alias("kind")))
    kinds = stored(rows.where("usable").groupBy("kind").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("vec").alias("vec")), "vectors")
    chosen = kinds.orderBy(F.xxhash64("kind", F.lit(1)), "kind").select("vec").limit(pivots).collect()
    width = kinds.agg(F.max(F.size("vec"))).first()[0]
    if not chosen:
        return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))

    radius = float(np.sqrt(2 - 2 * cosine))
    placed = stored(kinds.mapInArrow(
        _assign(_unit([r.vec for r in chosen], width), radius),
        "kind bigint, rep bigint, copies bigint, vec array<double>, own int, cells array<int>"), "cells")
    cell = placed.select("own", F.explode("cells").alias("cell"))
    sizes = cell.groupBy("cell").agg(  # a row for each pivot
        F.ceil(F.sum((F.col("own") == F.col("cell")).cast("int")) / BLOCK).cast("int").alias("own_blocks"),
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("near_blocks"))
    seats = (placed.withColumn("cell", F.explode("cells")).drop("cells")
             .join(F.broadcast(sizes), "cell").where("own_blocks > 0"))

    def block(n):
        return F.pmod(F.xxhash64("kind", F.lit(2)), F.col(n)).cast("int")

    def all_blocks(n):
        return F.sequence(F.lit(0), F.col(n) - 1)

    columns = ["cell", "kind", "rep", "copies", "vec"]
    met = (seats.where(F.col("own") == F.col("cell"))
           .select(*columns, block("own_blocks").alias("x"), F.explode(all_blocks("near_blocks")).alias("y"),
                   F.lit(True).alias("is_own"), F.lit(False).alias("is_near"))
           .unionByName(seats.select(
               *columns, F.explode(all_blocks("own_blocks")).alias("x"), block("near_blocks").alias("y"),
               F.lit(False).alias("is_own"), F.lit(True).alias("is_near"))))
    found = stored(met.groupBy("cell", "x", "y").applyInPandas(
        _join_blocks(cosine, width), "kind bigint, links bigint, a bigint, b bigint"), "vector_links")

    counts = found.groupBy("kind").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    labelled = (kinds.select("kind", "rep", "copies").join(counts, "kind", "left")
                .join(components, F.col("rep") == F.col("id"), "left")
                .select("kind", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "rep").alias("component_id")))
    linked = (rows.where("usable").select("vec_id", "kind").join(labelled, "kind")
              .select("vec_id", "n_links", "component_id"))
    alone = rows.where(~F.col("usable")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))
