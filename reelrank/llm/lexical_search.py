"""Ranked lexical search: the best documents of a corpus for each item of a query table.

Scores follow BM25 in integer arithmetic, so that equal documents score equally on any
machine. Of a document, a score depends only on how often it holds the items' terms and on
its length measure. So each text is first reduced to those term counts. Documents that agree
in all of them, and in the length measure, form a class, found by a hash and confirmed by the
values themselves. A class is scored once. Only its k smallest ids can reach a result, as equal
scores rank by ascending id; so a class of a million copies weighs as much as one of ten.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table, stored
from reelrank.llm.words import ALNUM, in_slices, split_words

TERMS_AT_ONCE = 1 << 16  # of all items that are searched together, repeats counted: bounds what is broadcast
CELLS_AT_ONCE = 1 << 22  # of the table of term scores by document in a task


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in in_slices(whole, "text"):
            hashes, bounds = split_words(batch.column("text"), ALNUM)
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(row)), pa.array(hashes.view(np.int64))], names=["item_id", "term"])


def _count_terms(vocabulary):
    """Per text its number of terms, and the places and counts of those in a sorted vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for whole in batches:
            for batch in in_slices(whole, "text"):
                hashes, bounds = split_words(batch.column("text"), ALNUM)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[place] == hashes
                row = np.repeat(np.arange(len(batch)), np.diff(bounds))
                keys, counts = np.unique(row[found] * len(known) + place[found], return_counts=True)
                at = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(at, pa.array((keys % len(known)).astype(np.int32))),
                     pa.ListArray.from_arrays(at, pa.array(counts.astype(np.int32)))],
                    names=["doc_id", "n_terms", "terms", "counts"])

    return run


class _Best:
    """The k best classes of each item so far, by score and then by smallest document."""

    def __init__(self, items: int, k: int):
        self.k, self.limit = k, np.ones(items, np.int64)  # a class must score as much to enter
        self.item = self.score = self.first = np.zeros(0, np.int64)
        self.docs: list = []

    def add(self, scores: np.ndarray, docs: list) -> None:
        """Offer a block of classes: a row of scores for each item, and the documents of each class."""
        item, column = np.nonzero(scores >= self.limit[:, None])
        if not len(item):
            return
        first = np.array([ids[0] for ids in docs], np.int64)
        source = np.concatenate((np.arange(len(self.item)), len(self.item) + column))
        item = np.concatenate((self.item, item))
        score = np.concatenate((self.score, scores[item[len(self.item):], column]))
        first = np.concatenate((self.first, first[column]))
        order = np.lexsort((first, -score, item))
        sorted_items = item[order]
        place = np.arange(len(order)) - np.searchsorted(sorted_items, sorted_items)
        self.limit[sorted_items[place == self.k - 1]] = score[order[place == self.k - 1]]
        kept = order[place < self.k]
        held = self.docs + docs
        self.docs = [held[n] for n in source[kept]]
        self.item, self.score, self.first = item[kept], score[kept], first[kept]


def _score_classes(shared, k: int):
    """The k best classes of a task for each item, with their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of, weights = shared.value
        best = _Best(len(terms_of), k)
        step = max(1, CELLS_AT_ONCE // max(1, len(weights)))
        for whole in batches:
            for start in range(0, len(whole), step):
                batch = whole.slice(start, step)
                terms, counts = (batch.column(name).flatten().to_numpy() for name in ("terms", "counts"))
                sizes = np.diff(batch.column("terms").offsets.to_numpy())
                measure = np.repeat(batch.column("measure").to_numpy(), sizes)
                table = np.zeros((len(weights), len(batch)), np.int64)
                table[terms, np.repeat(np.arange(len(batch)), sizes)] = weights[terms] * (
                    1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 8 * measure))
                scores = np.stack([table[terms].sum(axis=0) for terms in terms_of])
                best.add(scores, batch.column("docs").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.item.astype(np.int32)), pa.array(best.score), pa.array(best.first),
             pa.array(best.docs, pa.list_(pa.int64()))], names=["item", "score", "first", "docs"])

    return run


def _search(docs: DataFrame, items: list, k: int) -> DataFrame:
    """Rank all documents for a bounded number of items: rows of item_id and its distinct terms."""
    spark = docs.sparkSession
    terms = np.unique(np.concatenate([np.array(item["terms"], np.int64).view(np.uint64) for item in items]))
    counted = stored(docs.mapInArrow(_count_terms(spark.sparkContext.broadcast(terms)),
                                     "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"), "term_counts")
    n_docs, total = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()  # a row for each term
    holders = np.zeros(len(terms))
    holders[held["term"]] = held["count"]
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holders + 1))).astype(np.int64)

    same = ["hash", "measure", "terms", "counts"]
    classes = (counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
               .withColumn("measure", F.expr(f"10 + (90 * n_terms * {n_docs}L) div {total or 1}L"))
               .withColumn("hash", F.xxhash64("measure", "terms", "counts"))
               .withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("doc_id")))
               .where(F.col("place") <= k)
               .groupBy(*same).agg(F.array_sort(F.collect_list("doc_id")).alias("docs")))
    shared = spark.sparkContext.broadcast(
        ([np.searchsorted(terms, np.array(item["terms"], np.int64).view(np.uint64)) for item in items], weights))
    found = classes.select("measure", "terms", "counts", "docs").mapInArrow(
        _score_classes(shared, k), "item int, score bigint, first bigint, docs array<bigint>")

    def rank(*order):
        return F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), *order))

    names = spark.createDataFrame([(n, item["item_id"]) for n, item in enumerate(items)], "item int, item_id bigint")
    return (found.withColumn("place", rank("first")).where(F.col("place") <= k)
            .select("item", "score", F.explode("docs").alias("doc_id"))
            .withColumn("rank", rank("doc_id")).where(F.col("rank") <= k)
            .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``(item_id, rank, doc_id, score)``.

    ``docs``: doc_id and text; ``items``: item_id and text; other columns are not read. Terms are runs
    of digits, letters and characters beyond ASCII, with only A to Z lower-cased. Only documents that
    share a term with the item are returned, equal scores by ascending doc_id. Null and empty texts
    have no terms; an item without terms gives no rows. Rows with one item_id, null included, are one
    item with the terms of all. Rows with one doc_id are documents of their own; those without a
    doc_id count in the statistics only.

    Items are searched together up to ``TERMS_AT_ONCE`` terms; a larger table is cut into parts that
    each read the documents again.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    terms = stored(items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                   .mapInArrow(_distinct_terms, "item_id bigint, term bigint").distinct()
                   .groupBy("item_id").agg(F.collect_list("term").alias("terms")), "item_terms")
    n_terms = terms.agg(F.sum(F.size("terms"))).first()[0]
    if not n_terms:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    parts = math.ceil(n_terms / TERMS_AT_ONCE)
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    searched = [_search(docs, rows, k) for n in range(parts) if (rows := terms.where(part == n).collect())]
    return reduce(DataFrame.unionByName, searched)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
