"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Counts of single words and word pairs are stored quantised: an n-gram with a count of
c is entered 1 + floor(log2 c) times, as (n-gram, 1), (n-gram, 2) and so on. Probing
these until one is missing gives the count back to within a factor of two, in a few
bits for each n-gram.

The filter is made of segments, by n-gram hash, and grows with the text: every n-gram is
entered, and the number of segments follows the amount of text. A task counts its own rows,
packs the counts by segment, and each segment is then summed and turned into its bits by one
task. No worker ever holds more than a segment.

Scoring brings the questions to the segments. Texts are cut into slices; the distinct n-grams of
a slice go to their segments, and the answers come back to the slice, where they are added up for
each text. Segments also hold exact word counts, for the plain unigram score beside the model's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table, stored
from reelrank.llm.words import NOT_SPACE, in_slices, mix, split_words

SEGMENT_BYTES = 24 << 20  # text for each segment, about
LEAST_SEGMENTS = 12
SLICE_BYTES = 16 << 20  # text counted or scored at once, about
ASKED_TOKENS = 1 << 22  # whose n-grams are looked up in a copy of a segment, about
BITS_PER_ENTRY = 10
PROBES = 3
PAIR_WEIGHT = 0.6  # of the word pair's relative frequency in a smoothed probability
ADDED = 0.1  # to each count, for words not seen
END = np.uint64(0x5851F42D4C957F2D)  # the token after each text
START = np.uint64(0x14057B7EF767814F)


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed by planes of bytes, as most numbers need few of their eight."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes by the gaps between them."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by its end, and the texts' bounds."""
    words, at = split_words(texts, NOT_SPACE)
    words = np.insert(words, at[1:], END) if len(texts) else words
    return words, at + np.arange(len(at))


def _pairs(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before it, of 48 bits: far fewer meet than the filter itself confuses."""
    before = np.concatenate(([START], words[:-1]))
    before[at[:-1]] = START
    return mix(before * np.uint64(0x9FB21C651E98DF25) + words) & ~np.uint64(0xFFFF)


def _by_segment(values: np.ndarray, segments: int) -> Iterator[tuple[int, slice]]:
    """The segments of sorted hashes, in order, and where the hashes of each stand."""
    part = (values >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)  # rises with the hash
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    for a, b in zip(first, np.append(first[1:], len(values))):
        yield int(part[a]), slice(a, b)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


_COUNTED = pa.schema([("segment", pa.int32()), ("size", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])
_ASKED = pa.schema([("segment", pa.int32()), ("copy", pa.int32()), ("slice", pa.int64()), ("size", pa.int32()),
                    ("hashes", pa.binary())])


def _packed_counts(segments: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in in_slices(whole, "text", SLICE_BYTES):
                words, at = _tokens(batch.column("text"))
                rows = []
                for size, hashes in ((1, words), (2, _pairs(words, at))):
                    values, counts = np.unique(hashes, return_counts=True)
                    rows += [(k, size, _packed_hashes(values[i]), _packed(counts[i]))
                             for k, i in _by_segment(values, segments)]
                yield _record_batch(rows, _COUNTED)

    return run


def _summed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.concatenate([np.zeros(0, np.uint64), *map(_unpacked_hashes, rows["hashes"])])
    counts = np.concatenate([np.zeros(0, np.uint64), *map(_unpacked, rows["counts"])])
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else order
    return hashes[first], np.add.reduceat(counts, first) if len(first) else counts


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]  # 1 + floor(log2 c)


def _bits_of(hashes: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """The bits, within their segment, that an n-gram sets for one level of its count."""
    h = mix(hashes + np.uint64(level * 0xA0761D6478BD642F % 2 ** 64))
    step = (h >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield ((h + np.uint64(k) * step) & np.uint64(0xFFFFFFFF)) * np.uint64(bits) >> np.uint64(32)


def _build_segment(rows: pd.DataFrame) -> pd.DataFrame:
    words, word_counts = _summed(rows[rows["size"] == 1])
    pairs, pair_counts = _summed(rows[rows["size"] == 2])
    hashes, levels = np.concatenate((words, pairs)), _levels(np.concatenate((word_counts, pair_counts)))
    size = int(max(8, levels.sum() * BITS_PER_ENTRY // 8 + 1))
    bits = np.zeros(size * 8, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        hashes, levels = hashes[levels >= level], levels[levels >= level]
        for at in _bits_of(hashes, level, size * 8):
            bits[at] = True
    return pd.DataFrame({"segment": [int(rows["segment"].iloc[0])], "bits": [np.packbits(bits).tobytes()],
                         "words": [_packed_hashes(words)], "counts": [_packed(word_counts)],
                         "n_words": [len(words)], "n_tokens": [int(word_counts.sum())]})


def _stored_levels(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How many times each n-gram was entered in a segment."""
    level, active, probe = np.zeros(len(hashes), np.uint8), np.arange(len(hashes)), 1
    while len(active):
        hit = np.ones(len(active), dtype=bool)
        for at in _bits_of(hashes[active], probe, len(bits) * 8):
            at = at.astype(np.int64)
            hit &= (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        active = active[hit]
        level[active] = probe
        probe += 1
    return level


@dataclass
class LanguageModel:
    """Quantised n-gram counts and exact word counts in segments, and the totals."""

    parts: DataFrame  # segment; bits; words, sorted hashes, and their counts
    segments: int
    tokens: int
    words: int


def learn_counts(texts: DataFrame) -> LanguageModel:
    """Count the words and word pairs of all texts; one without words counts its end."""
    texts = texts.select(F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = max(LEAST_SEGMENTS, -(-size // SEGMENT_BYTES))
    built = stored(
        texts.mapInArrow(_packed_counts(segments), "segment int, size int, hashes binary, counts binary")
        .groupBy("segment").applyInPandas(
            _build_segment, "segment int, bits binary, words binary, counts binary, n_words bigint, n_tokens bigint"),
        "ngram_counts")
    totals = built.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    return LanguageModel(built.select("segment", "bits", "words", "counts"), segments, totals[0] or 0, totals[1] or 0)


def _slice_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for whole in batches:
        for batch in in_slices(whole, "text", SLICE_BYTES):
            words, at = _tokens(batch.column("text"))
            kinds, places, counts = np.unique(words, return_inverse=True, return_counts=True)
            order = np.argsort(-counts)  # frequent words get small numbers, which pack well
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([_packed(np.diff(at))]), pa.array([len(words)]), pa.array([_packed_hashes(kinds)]),
                 pa.array([_packed(order)]), pa.array([_packed(rank[places])])],
                names=["slice", "doc_ids", "lengths", "n_tokens", "kinds", "ranked", "places"])
            number += 1


def _words_of(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's distinct words, the place of each word among them, and the texts' bounds."""
    return (_unpacked_hashes(row["kinds"]), _unpacked(row["ranked"]).astype(np.int64)[_unpacked(row["places"]).astype(np.int64)],
            np.concatenate(([0], np.cumsum(_unpacked(row["lengths"]).astype(np.int64)))))


def _ask_task(segments: int, copies: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                kinds, places, at = _words_of(row)
                yield _record_batch([
                    (k, row["slice"] % copies, row["slice"], size, _packed_hashes(values[found]))
                    for size, values in ((1, kinds), (2, np.unique(_pairs(kinds[places], at))))
                    for k, found in _by_segment(values, segments)], _ASKED)

    return run


def _answer(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Levels of all n-grams that slices ask a segment for, and exact counts of the words."""
    hashes = [_unpacked_hashes(h) for h in asked["hashes"]]
    levels, counts = [bytes(len(h)) for h in hashes], [_packed(np.zeros(len(h))) for h in hashes]
    if len(part) and len(asked):
        ends = np.cumsum([len(h) for h in hashes])[:-1]
        found = _stored_levels(np.frombuffer(part["bits"].iloc[0], np.uint8), np.concatenate(hashes))
        levels = [x.tobytes() for x in np.split(found, ends)]
        words = np.append(_unpacked_hashes(part["words"].iloc[0]), np.uint64(0))
        exact = np.append(_unpacked(part["counts"].iloc[0]), np.uint64(0))
        for i in np.flatnonzero(asked["size"] == 1):
            place = np.searchsorted(words[:-1], hashes[i])
            counts[i] = _packed(np.where(words[place] == hashes[i], exact[place], 0))
    return pd.DataFrame({"slice": asked["slice"], "segment": asked["segment"], "size": asked["size"], "levels": levels,
                         "counts": counts})


def _score_slice(tokens: int, words: int):
    base = tokens + ADDED * (words + 1)

    def middle(levels: pd.Series) -> np.ndarray:
        """The middle of the range of counts that an n-gram's entries stand for; 0 without any."""
        level = np.frombuffer(b"".join(levels), np.uint8).astype(np.float64)
        return np.where(level > 0, 0.75 * np.exp2(level), 0.0)

    def run(slices: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = slices.iloc[0]
        kinds, places, at = _words_of(row)
        answers = answers.sort_values("segment")  # the order of the hashes
        single, double = answers[answers["size"] == 1], answers[answers["size"] == 2]
        seen = middle(single["levels"])
        end_count = seen[np.searchsorted(kinds, END)]
        exact = np.concatenate([_unpacked(c) for c in single["counts"]]).astype(np.float64)
        pair = np.unique(_pairs(kinds[places], at), return_inverse=True)[1]
        seen = seen[places]
        before = np.concatenate(([0.0], seen[:-1]))
        before[at[:-1]] = end_count
        follows = np.minimum(middle(double["levels"])[pair] / np.maximum(before, 1.0), 1.0)
        weight = np.where(before > 0, PAIR_WEIGHT, 0.0)
        chance = weight * follows + (1 - weight) * np.minimum((seen + ADDED) / base, 1.0)
        return pd.DataFrame({
            "doc_id": pd.array(list(row["doc_ids"]), "Int64"), "n_tokens": np.diff(at),
            "n_known": np.add.reduceat((exact > 0).astype(np.int64)[places], at[:-1]), "train_tokens": tokens,
            "base_score": np.add.reduceat(np.log10((exact + ADDED) / base)[places], at[:-1]),
            "score": np.add.reduceat(np.log10(chance), at[:-1])})

    return run


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of whole texts, by the model and by exact word counts alone.

    ``docs``: doc_id and text; other columns are not read. Returns a row for each row:
    doc_id, n_tokens (words and the end of the text), n_known (tokens that were learned),
    train_tokens, base_score and score. The base score adds up log10((c + 0.1) / (N + 0.1 (V + 1)))
    for a word's count c, all N tokens and V distinct ones learned. The model's score mixes
    the same with how often the word follows the one before it. A null text counts as empty.
    """
    slices = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(_slice_task, "slice bigint, doc_ids array<bigint>, lengths binary, n_tokens bigint, "
                                             "kinds binary, ranked binary, places binary"), "slices")
    # a model much smaller than the texts is copied, so that no task answers for too many of them
    copies = max(1, -(-(slices.agg(F.sum("n_tokens")).first()[0] or 0) // (model.segments * ASKED_TOKENS)))
    asked = slices.mapInArrow(_ask_task(model.segments, copies),
                              "segment int, copy int, slice bigint, size int, hashes binary")
    parts = model.parts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    answers = parts.groupBy("segment", "copy").cogroup(asked.groupBy("segment", "copy")).applyInPandas(
        _answer, "slice bigint, segment int, size int, levels binary, counts binary")
    return slices.groupBy("slice").cogroup(answers.groupBy("slice")).applyInPandas(
        _score_slice(model.tokens, model.words),
        "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """A tenth of all documents, by their id: scored but not learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model of those not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_counts(docs.where(~held_out(F.col("doc_id"))))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
