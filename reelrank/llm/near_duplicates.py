"""Near-duplicate texts: an exact Jaccard join on word n-grams with signature trees.

Texts are sets of hashed word n-grams. Texts with equal sets collapse to one
representative, so copies cost nothing further. Representatives meet in cells:
each has a number of keys, every key made of two minima of its set under random
orders, and those sharing a key form a cell. Two sets at the similarity threshold
share no key at all with a probability of at most ``MISSED``, which is in the
range of a collision of 64-bit hashes.

A cell is searched with a tree. Its leaves are the sets as bitmaps over the
n-grams that the cell's sets have in common; an inner node holds its children's
bitmaps combined by OR and the range of their set sizes. Two trees are walked
together from their roots: a pair of nodes whose bitmaps have fewer bits in
common than the smallest sets below them would need can hold no link and is left
out with everything below it. For two leaves the count is the exact overlap. A
large cell is cut into blocks, and each pair of blocks is searched on its own, so
no task holds more than two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.tables import read_table, stored
from reelrank.llm.words import NOT_SPACE, in_slices, mix, shingles, split_words
from reelrank.llm.workers import return_memory, returns_memory

MISSED = 1e-10
LARGE_CELL = 4 << 20  # bytes of sets, after which a worker returns the memory of a search
BLOCK_SETS = 512  # sets of a block, and n-grams in all of them
BLOCK_GRAMS = 1 << 20
FAN_OUT = 8
FILTER_BITS = 1 << 26  # of the filter on documents that have a partner to compare
_BITMAP = 32768  # bits of one bitmap of Spark's bitmap functions


def _keys_needed(threshold: float) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - threshold ** 2))


def _gram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    grams, bounds = shingles(*split_words(texts, NOT_SPACE), size)
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(grams[a:b])


def _sketch(size: int, keys: int):
    """Per document: the size and a digest of its set, and its cell keys."""
    factors = mix(np.arange(1, 2 * keys + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in in_slices(whole, "text"):
                sets = list(_gram_sets(batch.column("text"), size))
                counts = np.array([len(s) for s in sets], dtype=np.int64)
                filled = np.flatnonzero(counts)
                minima = np.zeros((len(filled), 2 * keys), dtype=np.uint64)
                if len(filled):
                    grams = np.concatenate([sets[i] for i in filled])
                    starts = np.concatenate(([0], np.cumsum(counts[filled])[:-1]))
                    for k, factor in enumerate(factors):
                        minima[:, k] = np.minimum.reduceat(grams * factor, starts)
                place = np.arange(keys, dtype=np.uint64)
                found = mix(mix(minima[:, ::2]) + minima[:, 1::2] + place).view(np.int64)
                listed = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(np.where(counts > 0, keys, 0)))).astype(np.int32),
                    pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), listed],
                    names=["doc_id", "n_shingles", "digest", "keys"])

    return run


def _needed_sets(size: int, bitmaps):
    """Sets of the documents whose slot is marked; a few others may come with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for bucket, bits in bitmaps.value.items():
            marked[bucket * _BITMAP // 8:][:len(bits)] = np.frombuffer(bits, np.uint8)
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            hit = (marked[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1
            kept = batch.filter(pa.array(hit.astype(bool)))
            for part in in_slices(kept, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.array([s.tobytes() for s in _gram_sets(part.column("text"), size)], pa.binary())],
                    names=["doc_id", "grams"])

    return run


class SignatureTree:
    """Sets as bitmaps at the leaves, their OR and the range of their sizes above."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        self.levels = [(bitmaps, sizes, sizes)]
        while len(self.levels[-1][1]) > 1:
            bits, low, high = self.levels[-1]
            cuts = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, cuts, axis=0),
                                np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))


class _Groups:
    """Union-find over the sets of two blocks."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            above = self.parent[self.parent]
            if np.array_equal(above, self.parent):
                return above
            self.parent = above

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def dual_search(left: SignatureTree, right: SignatureTree, percent: int,
                offset: int) -> list[tuple[int, int]]:
    """Links that connect the leaves of two trees as all their links would.

    Leaf i of ``right`` has number ``offset + i`` in the result; with an offset of 0
    both are the same tree. A pair whose leaves are connected already is not compared.
    """
    groups, links = _Groups(offset + len(right.levels[0][1])), []
    depth = max(len(left.levels), len(right.levels)) - 1
    pairs = np.zeros((1, 2), dtype=np.int64)
    while True:
        sides = [tree.levels[min(depth, len(tree.levels) - 1)] for tree in (left, right)]
        (bits_a, low_a, high_a), (bits_b, low_b, high_b) = sides
        if not offset:
            pairs = pairs[pairs[:, 0] <= pairs[:, 1] if depth else pairs[:, 0] < pairs[:, 1]]
        a, b = pairs.T
        # overlap >= percent % of the union means overlap * (100 + percent) >= percent * (sum of sizes)
        need = percent * (low_a[a] + low_b[b])
        pairs, need = (x[np.minimum(high_a[a], high_b[b]) * (100 + percent) >= need] for x in (pairs, need))
        step = max(1, (8 << 20) // (8 * max(1, bits_a.shape[1])))
        kept = []
        for at in range(0, len(pairs), step):
            some, least = pairs[at:at + step], need[at:at + step]
            if not depth:
                roots = groups.roots()
                apart = roots[some[:, 0]] != roots[offset + some[:, 1]]
                some, least = some[apart], least[apart]
            common = np.bitwise_count(bits_a[some[:, 0]] & bits_b[some[:, 1]]).sum(axis=1, dtype=np.int64)
            some = some[common * (100 + percent) >= least]
            if depth:
                kept.append(some)
            else:
                links += [(int(x), int(offset + y)) for x, y in some if groups.join(x, offset + y)]
        if not depth:
            return links
        pairs = np.concatenate(kept) if kept else np.zeros((0, 2), np.int64)
        if not len(pairs):
            return []
        depth -= 1
        for side, tree in enumerate((left, right)):
            if depth < len(tree.levels) - 1:  # this tree has a level to go down
                children = len(tree.levels[depth][1])
                pairs = np.repeat(pairs, FAN_OUT, axis=0)
                pairs[:, side] = pairs[:, side] * FAN_OUT + np.tile(np.arange(FAN_OUT), len(pairs) // FAN_OUT)
                pairs = pairs[pairs[:, side] < children]


def _trees(blocks: list[list[np.ndarray]]) -> tuple[list[SignatureTree], list[np.ndarray]]:
    """A tree for each block, over bitmaps of the n-grams that two or more sets have."""
    sets = [s for block in blocks for s in block]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[number]
    owner, bit = owner[keep], place[number[keep]]
    bitmaps = np.zeros((len(sets), int(shared.sum()) // 64 + 1), dtype=np.uint64)
    np.bitwise_or.at(bitmaps, (owner, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
    sizes = np.array([len(s) for s in sets])
    # neighbours in the tree should be alike: order by the first n-gram in common, then size
    lead = np.full(len(sets), len(place))
    np.minimum.at(lead, owner, bit)
    trees, orders, first = [], [], 0
    for block in blocks:
        order = first + np.lexsort((sizes[first:first + len(block)], lead[first:first + len(block)]))
        trees.append(SignatureTree(bitmaps[order], sizes[order]))
        orders.append(order)
        first += len(block)
    return trees, orders


def _search_cell(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "doc_id"], kind="stable")
        parts = [part for _, part in rows.groupby("block")]
        ids = np.concatenate([part["doc_id"].to_numpy() for part in parts])
        trees, orders = _trees([[np.frombuffer(g, np.uint64) for g in part["grams"]] for part in parts])
        ids = ids[np.concatenate(orders)]
        if len(trees) == 1:
            links = dual_search(trees[0], trees[0], percent, 0)
        else:
            links = dual_search(trees[0], trees[1], percent, len(orders[0]))
        del trees
        if rows["grams"].map(len).sum() > LARGE_CELL:
            return_memory()
        return pd.DataFrame({"a": ids[[x for x, _ in links]] if links else np.zeros(0, np.int64),
                             "b": ids[[y for _, y in links]] if links else np.zeros(0, np.int64)})

    return run


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by the similarity of their word n-grams.

    ``docs``: doc_id bigint and text; other columns are not read. Words are runs of
    characters other than white space, A to Z lower-cased. A text's set holds its
    distinct runs of ``size`` words, or all its words as one run if it has fewer.
    Two documents link if their sets' overlap is at least ``percent`` % of their union.

    Returns ``(doc_id, n_shingles, component_id)`` for every row: the size of the set
    and the smallest doc_id reachable by links. A null or empty text, or one of white
    space, has an empty set and links with nothing, as does a null doc_id. Repeated
    rows give repeated results.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keys = _keys_needed(percent / 100)
    sketches = stored(docs.mapInArrow(
        returns_memory(_sketch(size, keys)), "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>"), "sketches")
    classes = (sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
               .groupBy("digest").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"),
                                      F.first("keys").alias("keys")))
    classes = stored(classes, "classes")

    # cells of two sets or more; of cells with the same sets, one stays
    seats = classes.select("rep", "n", F.explode("keys").alias("key"))
    cells = (seats.groupBy("key")
             .agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("grams"),
                  F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("who")).where("sets > 1")
             .groupBy("sets", "grams", "who").agg(F.min("key").alias("key"))
             .select("key", F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("grams") / BLOCK_GRAMS))
                     .cast("int").alias("blocks")))
    seats = stored(seats.join(cells, "key").select(
        "key", F.col("rep").alias("doc_id"), "blocks",
        F.pmod(F.xxhash64("rep", F.lit(7)), F.col("blocks")).cast("int").alias("block")), "seats")

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    marks = (seats.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / _BITMAP).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP).alias("bits")))
    bitmaps = spark.sparkContext.broadcast({r.bucket: bytes(r.bits) for r in marks.collect()})  # 8 MB at most
    sets = (docs.withColumn("slot", slot).where(F.col("doc_id").isNotNull())
            .mapInArrow(returns_memory(_needed_sets(size, bitmaps)), "doc_id bigint, grams binary"))
    # a document's block meets every block of its cell
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = (seats.select("key", "doc_id", "block", other.alias("other"))
           .select("key", "doc_id", "block", F.least("block", "other").alias("x"),
                   F.greatest("block", "other").alias("y")))
    links = (met.join(sets, "doc_id").groupBy("key", "x", "y")
             .applyInPandas(_search_cell(percent), "a bigint, b bigint"))
    components = connected_components(links)

    labelled = (classes.select("digest", "rep").join(components, F.col("rep") == F.col("id"), "left")
                .select("digest", F.coalesce("component", "rep").alias("component")))
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return (sketches.where(~alone).select("doc_id", "n_shingles", "digest").join(labelled, "digest")
            .select("doc_id", "n_shingles", F.col("component").alias("component_id"))
            .unionByName(sketches.where(alone).select(
                "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: runs of four words, 85 % in common."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), size=4, percent=85)
