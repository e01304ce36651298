"""Benchmark decontamination: searching test texts in suffix arrays of the training texts.

Training texts are cut into shards (slices of a Spark task's rows). A shard's suffix
array orders its word positions by the words that follow. Every suffix of every test
item, one for each word position with a whole window after it, is looked up in each
shard by binary search; the range of the array that it lands in holds all the places
where its window occurs. From each such place the match is extended to its full
length, which gives the longest verbatim match and where it lies.

Only positions that can match enter the array: those whose first three words (or the
whole window if it is shorter) also begin some test window. That leaves out nothing
and keeps the sort small, as few word triples of a corpus occur in its benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table, stored
from reelrank.llm.words import ALNUM, in_slices, shingles, split_words
from reelrank.llm.workers import returns_memory

WINDOW = 10
LEAD = 3
TEST_BYTES = 16 << 20  # of test text searched in one pass over the training texts

FOUND = pa.schema([("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string())),
                   ("longest_match", pa.int64()), ("longest_at", pa.int64())])
FOUND_TYPES = ("n_words bigint, hits array<bigint>, items array<string>, longest_match bigint, longest_at bigint")


@dataclass
class TestSuffixes:
    """The distinct windows of a set of test items, and where they occur.

    All arrays but the hashes have 32 bits, some 40 bytes a word in total.
    """

    words: np.ndarray  # hashes of all distinct items' words, then a run of zeros
    starts: np.ndarray  # of one occurrence of each window in ``words``
    sizes: np.ndarray  # words of each window
    places: np.ndarray  # all occurrences, by window
    left: np.ndarray  # words from each occurrence to the end of its item
    bounds: np.ndarray  # of each window's occurrences in ``places``
    owner: np.ndarray  # number of the text that each occurrence lies in
    holders: list[list[str]]  # ids of the items with each text
    leads: dict[int, np.ndarray]  # sorted hashes of the windows' first words, by how many words

    @classmethod
    def of(cls, ids: list, texts: list, window: int) -> TestSuffixes:
        alike: dict[str, list[str]] = {}
        for item, text in zip(ids, texts):
            alike.setdefault(text or "", []).extend([] if item is None else [str(item)])
        holders = list(alike.values())
        words, at = split_words(pa.array(list(alike), pa.string()), ALNUM)
        hashes, runs = shingles(words, at, window)
        owner = np.repeat(np.arange(len(holders)), np.diff(runs))
        starts = np.arange(len(hashes)) - runs[owner] + at[owner]
        _, kind = np.unique(hashes, return_inverse=True)
        order = np.argsort(kind, kind="stable")
        places, owner = starts[order], owner[order]
        left = at[owner + 1] - places
        bounds = np.searchsorted(kind[order], np.arange(kind.max(initial=-1) + 2))
        first = bounds[:-1]
        sizes = np.minimum(left[first], window)
        padded = np.concatenate((words, np.zeros(window, np.uint64)))
        leads = {int(n): np.unique(_run_hashes(padded, places[first][np.minimum(sizes, LEAD) == n], int(n)))
                 for n in np.unique(np.minimum(sizes, LEAD))}
        small = [x.astype(np.int32) for x in (places[first], sizes, places, left, bounds, owner)]
        return cls(padded, *small, holders, leads)

    def items_of(self, kinds: np.ndarray) -> list[str]:
        """The sorted ids of all items that hold any of these windows."""
        first, times = self.bounds[kinds], np.diff(self.bounds)[kinds]
        at = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        return sorted({item for text in np.unique(self.owner[at]) for item in self.holders[text]})


def _run_hashes(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[at + k]
    return total


def _in_sorted(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values


def suffix_array(words: np.ndarray, bounds: np.ndarray, test: TestSuffixes, window: int) -> np.ndarray:
    """Positions that may begin a test window, in the order of their next ``window`` words.

    ``words`` ends in ``window`` zeros, and a zero also stands between texts.
    """
    chosen = np.zeros(len(words) - window, dtype=bool)
    every = np.arange(len(chosen))
    for n, known in test.leads.items():
        chosen |= _in_sorted(_run_hashes(words, every, n), known)
    at = np.flatnonzero(chosen)
    return at[np.lexsort([words[at + k] for k in range(window - 1, -1, -1)])]


def _search(words: np.ndarray, array: np.ndarray, test: TestSuffixes, after: bool) -> np.ndarray:
    """By binary search, the first place in the array not before (or after) each test window."""
    low, high = np.zeros(len(test.starts), np.int64), np.full(len(test.starts), len(array))
    while (low < high).any():
        open_ = low < high
        middle = np.minimum((low + high) // 2, len(array) - 1)
        order = np.zeros(len(low), np.int8)
        for k in range(int(test.sizes.max())):
            x, y = words[array[middle] + k], test.words[test.starts + k]
            order = np.where((order == 0) & (k < test.sizes), (x > y).astype(np.int8) - (x < y), order)
        right = open_ & ((order <= 0) if after else (order < 0))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _match_lengths(words: np.ndarray, at: np.ndarray, kind: np.ndarray, test: TestSuffixes) -> np.ndarray:
    """Words that agree from each place on with the item, of those holding its window, that agrees longest."""
    times = np.diff(test.bounds)[kind]
    pair = np.repeat(np.arange(len(at)), times)
    which = np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(test.bounds[kind], times)
    size = test.sizes[kind][pair]
    going = np.flatnonzero(size < test.left[which])
    while len(going):
        n = size[going]
        x = words[np.minimum(at[pair[going]] + n, len(words) - 1)]
        going = going[x == test.words[test.places[which[going]] + n]]
        size[going] += 1
        going = going[size[going] < test.left[which[going]]]
    return np.maximum.reduceat(size, np.cumsum(times) - times) if len(size) else size


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Ranges in order of their starts as disjoint ones: start, end, start, end ..."""
    reach = np.maximum.accumulate(ends)
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return np.stack((starts[new], reach[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(ends) - 1]))]), 1).ravel().tolist()


def search_shard(texts: pa.Array, test: TestSuffixes, window: int) -> list[tuple]:
    """Per text: its number of words, hit ranges, items, and the longest match and its place."""
    found, at = split_words(texts, ALNUM)
    # a zero after each text keeps windows from running on into the next
    counts = np.diff(at)
    words = np.insert(found, at[1:], np.uint64(0)) if len(counts) else found
    bounds = at + np.arange(len(at))
    words = np.concatenate((words, np.zeros(window, np.uint64)))
    array = suffix_array(words, bounds, test, window) if len(test.starts) else np.zeros(0, np.int64)
    if not len(array):
        return [(int(n), [], [], 0, None) for n in counts]
    first, last = _search(words, array, test, False), _search(words, array, test, True)
    runs = last - first
    kind = np.repeat(np.arange(len(runs)), runs)
    place = array[np.arange(len(kind)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first, runs)]
    order = np.argsort(place, kind="stable")
    place, kind = place[order], kind[order]
    length = _match_lengths(words, place, kind, test)
    cut = np.searchsorted(place, bounds)
    out = []
    for i, n in enumerate(counts):
        a, b = cut[i], cut[i + 1]
        if a == b:
            out.append((int(n), [], [], 0, None))
            continue
        at_word = place[a:b] - bounds[i]
        best = int(np.argmax(length[a:b]))
        out.append((int(n), _merged(at_word, at_word + test.sizes[kind[a:b]]), test.items_of(np.unique(kind[a:b])),
                    int(length[a + best]), int(at_word[best])))
    return out


def _with_earlier(row: tuple, hits: list, items: list, longest: int, at: int | None) -> tuple:
    """A text's result joined with that of an earlier part of the test items."""
    if not hits:
        return row
    if not row[1]:
        return row[0], hits, items, longest, at
    ranges = np.array(hits + row[1]).reshape(-1, 2)
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    best = max((longest, -at), (row[3], -row[4]))
    return row[0], _merged(*ranges.T), sorted({*items, *row[2]}), best[0], -best[1]


def _search_task(test, window: int, again: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in in_slices(whole, "text"):
                rows = search_shard(batch.column("text"), test.value, window)
                if again:
                    earlier = [batch.column(name).to_pylist() for name in FOUND.names[1:]]
                    rows = [_with_earlier(row, *old) for row, *old in zip(rows, *earlier)]
                kept = [name for name in batch.schema.names if name not in FOUND.names]
                columns = list(zip(*rows)) or [[]] * len(FOUND)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name) for name in kept]
                    + [pa.array(list(c), f.type) for c, f in zip(columns, FOUND)], names=kept + FOUND.names)

    return run


def search_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where texts repeat ``window`` consecutive words of a test item.

    ``docs``: any columns, with text; a column named like a result is replaced.
    ``benchmark``: item_id and text. Words are runs of digits, letters and characters
    beyond ASCII, A to Z lower-cased. An item with fewer words than the window, but not
    none, is one window. Added columns: n_words; hits, the ranges of words inside any
    occurrence of a window as start, end, start, end ... (the end exclusive); items,
    the ids whose windows occur, as sorted strings; longest_match, the words of the
    longest verbatim match that holds a window, and longest_at, the word that it begins
    at (the first of equals; null without one). Null and empty texts have no words.
    An item without an id is searched for like any other, but not listed.

    Test items are searched in parts of about ``TEST_BYTES``, each in one pass over the
    texts, so what is broadcast stays bounded.
    """
    spark = docs.sparkSession
    docs = docs.drop(*FOUND.names)
    benchmark = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where(F.col("text").isNotNull())
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // TEST_BYTES))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    for part in range(parts):
        items = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        test = spark.sparkContext.broadcast(
            TestSuffixes.of([r.item_id for r in items], [r.text for r in items], window))
        docs = docs.mapInArrow(returns_memory(_search_task(test, window, part > 0)), f"{schema}, {FOUND_TYPES}")
        if part < parts - 1:
            docs = stored(docs, "searched")
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any test item, with their own columns."""
    own = {name: f"own_{i}" for i, name in enumerate(docs.columns) if name in FOUND.names}
    clean = search_benchmark(docs.withColumnsRenamed(own), benchmark, window).where(F.size("hits") == 0)
    return clean.drop(*FOUND.names).withColumnsRenamed({v: k for k, v in own.items()}).select(docs.columns)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside test windows, and the items they come from."""
    found = search_benchmark(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                             read_table(spark, base_dir, "benchmark"))
    pairs = F.transform("hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    n_hit = F.aggregate(pairs, F.lit(0).cast("bigint"), lambda total, x: total + x)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        "longest_match", "longest_at")
