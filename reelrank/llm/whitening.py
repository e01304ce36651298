"""Whitening embeddings: principal components of a whole table, found incrementally.

Each task keeps the eigenvalues and eigenvectors of the scatter matrix of the vectors it has
seen. One more vector changes that matrix by a centred term of rank one. The new eigenvalues
are the roots of a secular equation, each between two old ones, and the new eigenvectors follow
from them. Directions that the vector does not touch, and equal eigenvalues, are set aside first
(deflation). The tasks' spectra are combined in the same way: each eigenvector of one is a term of
rank one for the other.

What this leaves is a basis close to the eigenvectors. A last pass projects all centred vectors on
it (Rayleigh-Ritz) and corrects it by the small matrix of their products, to double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table, stored

COMPONENTS = 16
STEPS = 64  # grid steps in a unit; entries are rounded down to the grid
OFFSET = 1_000_000  # added to each entry, in steps
VECTORS_A_TASK = 8192  # an update takes about a millisecond
MERGED_AT_ONCE = 16  # spectra that one task combines
SMALL = 1e-12  # of the largest eigenvalue: what counts as nothing, and as equal
PRECISION = 1e-8  # of the secular equation's roots; the last pass corrects what this leaves
SPECTRUM = "part bigint, n bigint, sums array<bigint>, values array<double>, vectors array<double>"


def _secular_roots(poles: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of 1 + sum(squares / (poles - root)) = 0.

    ``poles`` ascend and differ, ``squares`` are positive. Root i lies between poles i and i + 1, the
    last one above all. Each is found relative to the nearer pole, so that the differences keep their
    precision, by fitting a function with the two poles around it and stepping to that one's root.
    """
    n = len(poles)
    row = np.arange(n)
    gap = np.append(np.diff(poles), squares.sum())
    apart = poles - poles[:, None]
    middle = 1 + (squares / (apart - gap[:, None] / 2)).sum(axis=1)
    from_right = (middle < 0) & (row < n - 1)
    apart -= np.where(from_right, gap, 0)[:, None]
    low = np.where(from_right, -gap / 2, np.where(middle < 0, gap / 2, 0))
    high = np.where(from_right, 0, np.where(middle < 0, gap, gap / 2))
    left, all_of = np.tri(n), np.ones(n)
    at = (low + high) / 2
    for _ in range(60):
        distance = apart - at[:, None]
        terms = squares / distance
        value = 1 + terms @ all_of
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        terms /= distance  # now slopes
        a, b = distance[row, row], distance[row, np.minimum(row + 1, n - 1)]
        slope = terms @ all_of
        found = np.abs(value) <= PRECISION * (1 + slope * np.minimum(np.abs(a), np.abs(b)))
        if found.all():
            break
        terms *= left
        slope_left = terms @ all_of
        constant = value - a * slope_left - b * (slope - slope_left)
        linear, product = (a + b) * value - a * b * slope, a * b * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(linear * linear - 4 * product * constant, 0))
            step = np.where(linear <= 0, (linear - root) / (2 * constant), 2 * product / (linear + root))
            step[-1] = a[-1] + a[-1] * a[-1] * slope[-1] / (value[-1] - a[-1] * slope[-1])
            new = at + step
            at = np.where(found, at, np.where((new > low) & (new < high), new, (low + high) / 2))
    return apart - at[:, None]


class Spectrum:
    """Eigenvalues, ascending, and eigenvectors of a symmetric matrix that grows by terms of rank one."""

    def __init__(self, values: np.ndarray, vectors: np.ndarray):
        self.values, self.vectors = values, vectors

    def add(self, direction: np.ndarray, weight: float = 1.0) -> None:
        """Add ``weight`` times the outer product of ``direction`` with itself."""
        values, vectors = self.values, self.vectors
        part = direction @ vectors
        size = weight * (part @ part)
        if size <= 0:
            return
        nothing = SMALL * max(values[-1], size)
        for i in np.flatnonzero(np.diff(values) <= nothing):  # turn equal ones until one takes all of the vector
            length = np.hypot(part[i], part[i + 1])
            if part[i] and length:
                cosine, sine = part[i + 1] / length, part[i] / length
                vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[cosine, sine], [-sine, cosine]])
                part[i], part[i + 1] = 0, length
        squares = weight * part * part
        used = np.flatnonzero(squares > nothing * SMALL)
        distance = _secular_roots(values[used], squares[used])
        turned = part[used] / distance
        turned /= np.sqrt(np.einsum("ij,ij->i", turned, turned))[:, None]
        values[used] -= distance.diagonal()
        vectors[:, used] = vectors[:, used] @ turned.T
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]


def _row(part: int, n: int, sums: np.ndarray, spectrum: Spectrum) -> dict:
    return {"part": [part], "n": [n], "sums": [sums], "values": [spectrum.values], "vectors": [spectrum.vectors.ravel()]}


def _learn(width: int):
    """The spectrum of a task's vectors around their mean."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        n, sums, spectrum = 0, np.zeros(width, np.int64), Spectrum(np.zeros(width), np.eye(width))
        for batch in batches:
            for x in batch.column("x").flatten().to_numpy().reshape(-1, width):
                if n:
                    spectrum.add((n * x - sums) / n, n / (n + 1))
                n, sums = n + 1, sums + x
        if n:
            row = _row(TaskContext.get().partitionId(), n, sums, spectrum)
            yield pa.RecordBatch.from_pandas(pd.DataFrame(row), preserve_index=False)

    return run


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    """One spectrum for several: their own terms, and one for the distance between their means."""
    rows = rows.sort_values("part")
    n, sums, whole = 0, 0, None
    for row in rows.itertuples():
        width = len(row.sums)
        values, vectors, own = row.values.copy(), row.vectors.reshape(width, width).copy(), np.array(row.sums)
        if whole is None:
            n, sums, whole = row.n, own, Spectrum(values, vectors)
            continue
        for value, vector in zip(values, vectors.T):
            if value > 0:
                whole.add(vector, value)
        whole.add(own / row.n - sums / n, n * row.n / (n + row.n))
        n, sums = n + row.n, sums + own
    return pd.DataFrame(_row(int(rows["part"].iloc[0]), n, sums, whole))


def _products(n: int, sums: np.ndarray, basis: np.ndarray):
    """Per task the sums of products of all centred vectors, projected on a basis."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(sums))
            projected = ((n * x - sums) / n) @ basis
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    return run


def _covariance(fit: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    cells = (fit.mapInArrow(_products(n, sums, basis), "cell bigint, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    return cells["value"].to_numpy().reshape(basis.shape[1], -1) / n


def _project(n: int, sums: np.ndarray, basis: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = n * batch.column("x").flatten().to_numpy().reshape(-1, len(sums)) - sums
            exact = (centred.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
            deviation = pa.array((centred * centred).sum(axis=1), mask=~exact)
            whitened = (centred / n) @ basis
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * basis.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), deviation, pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))],
                names=["vec_id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates of all vectors on the first principal components, each with a variance of 1.

    ``vectors``: vec_id and embedding, an array of numbers; other columns are not read. Vectors that
    are null, or hold a null, NaN or infinite entry, are left out. Shorter vectors count as ending in
    zeros. Entries are rounded down to steps of 1 / ``STEPS`` and moved by ``OFFSET``, so that sums are
    exact. Mean and components are those of the distinct vectors, each counted once.

    Returns a row for each vector and component, numbered from 1 by falling variance: ``(vec_id,
    component, n, deviation, whitened, explained, identity_error)``. ``n``: distinct vectors;
    ``deviation``: sum of (n x - sum of all x)^2 over the entries, null beyond 64 bits; ``explained``:
    the component's share of the variance; ``identity_error``: the largest entry by which the
    covariance of the results, as measured, departs from the identity. Components without variance are
    left out, so one distinct vector, like an empty table, gives no rows.
    """
    spark, infinite = vectors.sparkSession, float("inf")
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vec"))
            .where(F.col("vec").isNotNull() & F.forall("vec", lambda c: F.coalesce(
                ~F.isnan(c) & (F.abs(c) < infinite), F.lit(False)))))
    empty = spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                      "explained double, identity_error double")
    width = rows.agg(F.max(F.size("vec"))).first()[0]
    if not width:
        return empty
    padded = F.concat("vec", F.array_repeat(F.lit(0.0), width - F.size("vec")))
    rows = rows.select("vec_id", F.transform(padded, lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))
    fit = stored(rows.select("x").distinct(), "distinct_vectors")

    tasks = -(-fit.count() // VECTORS_A_TASK)
    spectra = stored(fit.repartition(tasks).mapInArrow(_learn(width), SPECTRUM), "spectra")
    while (count := spectra.count()) > 1:
        groups = -(-count // MERGED_AT_ONCE)
        ranked = F.pmod(F.xxhash64("part"), F.lit(groups)) if groups > 1 else F.lit(0)
        spectra = stored(spectra.groupBy(ranked.alias("group")).applyInPandas(_combine, SPECTRUM), "spectra")
    last = spectra.first()
    n, sums = last["n"], np.array(last["sums"])
    basis = np.linalg.qr(np.array(last["vectors"]).reshape(width, width))[0]

    variances, turned = np.linalg.eigh(_covariance(fit, n, sums, basis))
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > SMALL * variances.max()][:components]
    if not len(order):
        return empty
    whitening = basis @ turned[:, order] / np.sqrt(variances[order])
    error = float(np.abs(_covariance(fit, n, sums, whitening) - np.eye(len(order))).max())
    explained = F.array(*[F.lit(float(v)) for v in variances[order] / variances.sum()])
    return (rows.mapInArrow(_project(n, sums, whitening), "vec_id bigint, deviation bigint, whitened array<double>")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their first 16 principal components."""
    return whiten(read_table(spark, base_dir, "embeddings"))
