"""Token ids in compact files: an adaptive range coder over mixed context predictions.

A file row holds the ids of whole documents, cut into blocks of ``BLOCK_IDS`` ids. A document
with the text of the one before it, as where a corpus repeats documents, is neither tokenized
nor coded again: the row notes that it has the same ids. Each block is coded on its own: its model starts afresh, and it has a checksum. For the next
id the model mixes three predictions: the id that last followed the two before it
(order 2), the one that last followed the last id (order 1), and the ids that the block has
held so far (order 0), with a share for new ones. How much of the probability goes to each
adapts: to how reliable the first two have been lately, and to how many ids were new. The
mixed distribution drives a range coder with 24-bit digits.

All blocks of a row are coded side by side, one id of each at a time, as NumPy arrays.

Rows are stored as Parquet, so that Spark's writers and readers give atomic results on any
file system. Layout of ``payload``, little-endian: the number of blocks n (uint32); for each
block its number of ids and of digits, the crc32 of its ids, and its largest id plus one, as
uint32 (n times four uint32); all digits in order of blocks, 3 bytes each.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table
from reelrank.llm.words import in_slices
from reelrank.llm.workers import returns_memory
from reelrank.session import job_dir

END_ID = 2
BLOCK_IDS = 4096
ROW_IDS = 1 << 21  # ids of a file row, or one document if that is longer
IDS_AT_ONCE = 1 << 19  # handed on together when files are read
SLOTS = 4096  # of a block's table of order-2 predictions, and of that of order 1
SHARE_SIZE = 1 << 18  # of one part of the split between the predictions, in the coder's units
TEXT_AT_ONCE = 1 << 18  # bytes of text that are tokenized together
SHARE_BITS = 6  # of the split between the three predictions
FILE_SCHEMA = ("part int, row int, doc_ids array<bigint>, lengths array<bigint>, again array<boolean>, n_ids bigint, "
               "payload binary")


class BlockModel:
    """Order-1 and order-2 predictions of many blocks at once, and their reliability."""

    def __init__(self, blocks: int):
        self.at = np.arange(blocks) * SLOTS
        self.follows = np.full((2, blocks * SLOTS), -1, np.int32)  # order 2, order 1
        self.hits = np.full((2, 3, blocks), 1 << 14, np.int32)  # by what the other one says; of 1 << 16
        self.last = np.zeros((2, blocks), np.int64)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For the first n blocks: both predicted ids, and the shares of the two in 1 << SHARE_BITS."""
        one, two = self.last[0, :n], self.last[1, :n]
        self.slots = (self.at[:n] + ((one * 40503 + two * 30011 >> 3) & (SLOTS - 1)),
                      self.at[:n] + ((one * 40503 >> 4) & (SLOTS - 1)))
        second, first = self.follows[0][self.slots[0]], self.follows[1][self.slots[1]]
        self.case = np.where(second < 0, 0, np.where(second == first, 1, 2))
        first = np.where(second == first, -1, first)  # one id needs one share
        lane = np.arange(n)
        top = (1 << SHARE_BITS) - 2
        a = np.where(second < 0, 0, 1 + (self.hits[0][self.case, lane] * (top - 2) >> 16))
        b = np.where(first < 0, 0, 1 + (self.hits[1][self.case, lane] * (top - a - 1) >> 16))
        return second, first, a, b

    def learn(self, n: int, ids: np.ndarray, second: np.ndarray, first: np.ndarray) -> None:
        lane = np.arange(n)
        for k, guess in ((0, second), (1, first)):
            old = self.hits[k][self.case, lane]
            new = old + np.where(guess == ids, (1 << 16) - old >> 4, -(old >> 4))
            self.hits[k][self.case, lane] = np.where(guess < 0, old, new)
            self.follows[k][self.slots[k]] = ids
        self.last[1, :n] = self.last[0, :n]
        self.last[0, :n] = ids


class BlockIds:
    """Order-0 predictions of many blocks at once: equal parts for ids met before, the rest for new ones."""

    def __init__(self, bounds: np.ndarray):
        self.bounds = bounds  # all ids of a block are below its bound
        self.met = np.zeros(len(bounds), np.int64)
        self.asked = np.zeros(len(bounds), np.int64)  # ids that the higher orders did not predict

    def split(self, n: int, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the first n blocks and ``size`` units: the width of a known id, that of a new one, and where those begin."""
        met, bounds = self.met[:n], self.bounds[:n]
        new = np.maximum(size * (met + 1) // (self.asked[:n] + 2), bounds)
        new = np.where(met > 0, np.minimum(new, size - met), size)
        return (size - new) // np.maximum(met, 1), new // bounds, size - new

    def learn(self, n: int, asked: np.ndarray, new: np.ndarray) -> None:
        self.asked[:n] += asked
        self.met[:n] += new


def _first_meetings(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of each block: its number among the block's distinct ids as they appear, and if it is new there."""
    places, news = np.empty(blocks.shape, np.int16), np.empty(blocks.shape, dtype=bool)
    for block, place, new in zip(blocks, places, news):
        _, first, which = np.unique(block, return_index=True, return_inverse=True)
        new[:] = False
        new[first] = True
        place[:] = (np.cumsum(new) - 1)[first][which]
    return places, news


def encode_row(ids: np.ndarray) -> bytes:
    """Code an array of ids below ``SHARE_SIZE``."""
    if len(ids) and ids.max() >= SHARE_SIZE:
        raise ValueError("an id is too large")
    sizes = np.full(-(-len(ids) // BLOCK_IDS), BLOCK_IDS)
    if len(sizes):
        sizes[-1] = len(ids) - BLOCK_IDS * (len(sizes) - 1)
    blocks = np.zeros((len(sizes), BLOCK_IDS), np.int32)
    blocks.ravel()[:len(ids)] = ids
    places, news = _first_meetings(blocks)
    bounds = blocks.max(axis=1, initial=0).astype(np.int64) + 1
    model, known = BlockModel(len(sizes)), BlockIds(bounds)
    low, span = np.zeros(len(sizes), np.uint64), np.full(len(sizes), (1 << 56) - 1, np.uint64)
    digits = np.zeros((BLOCK_IDS + 3, len(sizes)), np.uint32)
    given = np.zeros((BLOCK_IDS + 3, len(sizes)), dtype=bool)
    for step in range(int(sizes.max(initial=0))):
        n = len(sizes) if step < sizes[-1] else len(sizes) - 1  # only the last block is shorter
        now, place, new = blocks[:n, step].astype(np.int64), places[:n, step], news[:n, step]
        second, first, a, b = model.predict(n)
        wide, narrow, begin = known.split(n, ((1 << SHARE_BITS) - a - b) * SHARE_SIZE)
        by_two, by_one = now == second, now == first
        start = np.where(by_two, 0, np.where(by_one, a * SHARE_SIZE, (a + b) * SHARE_SIZE + np.where(
            new, begin + now * narrow, place * wide)))
        width = np.where(by_two, a * SHARE_SIZE, np.where(by_one, b * SHARE_SIZE, np.where(new, narrow, wide)))
        unit = span[:n] >> np.uint64(24)
        low[:n] += unit * start.astype(np.uint64)
        span[:n] = unit * width.astype(np.uint64)
        out = span[:n] < 1 << 32
        digits[step, :n], given[step, :n] = low[:n] >> np.uint64(32), out
        low[:n] = np.where(out, (low[:n] & np.uint64(0xFFFFFFFF)) << np.uint64(24), low[:n])
        span[:n] = np.where(out, span[:n] << np.uint64(24), span[:n])
        model.learn(n, now, second, first)
        known.learn(n, ~(by_two | by_one), new)
    for k in range(3):  # what is left in low
        digits[BLOCK_IDS + k], given[BLOCK_IDS + k] = low >> np.uint64(32), True
        low = (low & np.uint64(0xFFFFFFFF)) << np.uint64(24)
    del places, news, model, known  # as large as the digits
    lengths = given.sum(axis=0)
    flat = digits.T[given.T].astype(np.int32)
    del digits, given
    while (over := np.flatnonzero(flat >> 24)).size:  # carries go to the digit before
        flat[over] &= 0xFFFFFF
        flat[over - 1] += 1
    sums = [zlib.crc32(block[:size].astype("<u4").tobytes()) for block, size in zip(blocks, sizes)]
    return (np.array([len(sizes)], "<u4").tobytes() + np.stack((sizes, lengths, sums, bounds), 1).astype("<u4").tobytes()
            + flat.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes())


def decode_row(payload: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids that ``encode_row`` coded, or those of some of its blocks; a damaged block raises ``ValueError``."""
    n_blocks = int(np.frombuffer(payload, "<u4", 1)[0])
    head = np.frombuffer(payload, "<u4", 4 * n_blocks, 4).reshape(-1, 4).astype(np.int64)
    begins = np.cumsum(head[:, 1]) - head[:, 1]
    chosen = slice(first_block, last_block)
    sizes, lengths, sums, bounds = head[chosen].T
    if not len(sizes):
        return np.zeros(0, np.int64)
    begin = int(begins[chosen][0])
    packed = np.frombuffer(payload, np.uint8, 3 * int(lengths.sum()), 4 + 16 * n_blocks + 3 * begin).reshape(-1, 3).astype(np.uint64)
    digits = packed[:, 0] | packed[:, 1] << np.uint64(8) | packed[:, 2] << np.uint64(16)
    digits = np.concatenate((digits, np.zeros(3, np.uint64)))
    next_ = begins[chosen] - begin
    # code: how far the coded number lies above low, in the units of span
    code = digits[next_] << np.uint64(32) | digits[next_ + 1] << np.uint64(8) | digits[next_ + 2] >> np.uint64(16)
    kept = digits[next_ + 2] & np.uint64(0xFFFF)  # the digit's part below span's units
    next_ += 3
    model, known, lane = BlockModel(len(sizes)), BlockIds(bounds), np.arange(len(sizes))
    span = np.full(len(sizes), (1 << 56) - 1, np.uint64)
    blocks = np.zeros((len(sizes), BLOCK_IDS), np.int32)
    met = np.zeros((len(sizes), BLOCK_IDS + 1), np.int32)  # the distinct ids as they appeared
    for step in range(int(sizes.max())):
        n = len(sizes) if step < sizes[-1] else len(sizes) - 1
        second, first, a, b = model.predict(n)
        wide, narrow, begin_new = known.split(n, ((1 << SHARE_BITS) - a - b) * SHARE_SIZE)
        unit = span[:n] >> np.uint64(24)
        value = np.minimum(code[:n] // unit, (1 << 24) - 1).astype(np.int64)
        by_two, by_one = value < a * SHARE_SIZE, value < (a + b) * SHARE_SIZE
        above = np.maximum(value - (a + b) * SHARE_SIZE, 0)
        new = ~by_one & (above >= begin_new)
        place = np.minimum(above // np.maximum(wide, 1), BLOCK_IDS)
        fresh = (above - begin_new) // narrow
        now = np.where(by_two, second, np.where(by_one, first, np.where(new, fresh, met[lane[:n], place])))
        start = np.where(by_two, 0, np.where(by_one, a * SHARE_SIZE, (a + b) * SHARE_SIZE + np.where(
            new, begin_new + fresh * narrow, place * wide)))
        width = np.where(by_two, a * SHARE_SIZE, np.where(by_one, b * SHARE_SIZE, np.where(new, narrow, wide)))
        code[:n] -= unit * start.astype(np.uint64)
        span[:n] = unit * width.astype(np.uint64)
        out = span[:n] < 1 << 32
        digit = digits[np.minimum(next_[:n], len(digits) - 1)]
        code[:n] = np.where(out, code[:n] << np.uint64(24) | kept[:n] << np.uint64(8) | digit >> np.uint64(16), code[:n])
        kept[:n] = np.where(out, digit & np.uint64(0xFFFF), kept[:n])
        span[:n] = np.where(out, span[:n] << np.uint64(24), span[:n])
        next_[:n] += out
        model.learn(n, now, second, first)
        met[lane[:n], np.where(new, known.met[:n], BLOCK_IDS)] = now  # the last place is never read
        known.learn(n, ~by_one, new)
        blocks[:n, step] = now
    for block, size, expected in zip(blocks, sizes, sums):
        if zlib.crc32(block[:size].astype("<u4").tobytes()) != expected:
            raise ValueError("a block does not match its checksum")
    return blocks.ravel()[:sizes.sum()]


class WordTokenizer:
    """Encodes whole texts word by word and remembers the words' ids.

    Byte-level BPE never joins a word to the space after it, so a text's ids are those of its
    parts cut before each space. The exception is a space with white space on both sides, or
    after white space at the end; texts with one, or with the name of a special token, are encoded
    in one piece.
    """

    REMEMBERED = 300_000
    UNSAFE = re.compile(r"\s (?:\s|\Z)")

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian uint32."""
        whole = {i for i, text in enumerate(texts) if self.UNSAFE.search(text) or any(name in text for name in self.special)}
        words = [[] if i in whole else text.split(" ") for i, text in enumerate(texts)]
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        new = list(set().union(*(w[1:] for w in words)) - self.known.keys())
        self.known.update(zip(new, self._encode([" " + word for word in new])))
        first = self._encode([texts[i] if i in whole else w[0] for i, w in enumerate(words)])
        return [head + b"".join(map(self.known.__getitem__, w[1:])) for head, w in zip(first, words)]


def _write_task(definition, end_id: int):
    def row(part: int, number: int, docs: list, lengths: list, again: list, ids: list[bytes]) -> pa.RecordBatch:
        payload = encode_row(np.frombuffer(b"".join(ids), "<u4"))
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
             pa.array([lengths], pa.list_(pa.int64())), pa.array([again], pa.list_(pa.bool_())),
             pa.array([sum(lengths)], pa.int64()), pa.array([payload], pa.binary())],
            names=["part", "row", "doc_ids", "lengths", "again", "n_ids", "payload"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(definition.value), np.array([end_id], "<u4").tobytes()
        part, number, held, last, coded = TaskContext.get().partitionId(), 0, 0, None, b""
        docs, lengths, again, ids = [], [], [], []
        for whole in batches:
            for batch in in_slices(whole, "text", TEXT_AT_ONCE):
                texts = [text or "" for text in batch.column("text").to_pylist()]
                same = [text == before for text, before in zip(texts, [last, *texts])]
                fresh = iter(tokenizer.encode([text for text, known in zip(texts, same) if not known]))
                last = texts[-1]
                for doc, known in zip(batch.column("doc_id").to_pylist(), same):
                    if not known:
                        coded = next(fresh) + end
                    again.append(known and bool(docs))  # the first document of a row is always coded
                    docs.append(doc)
                    lengths.append(len(coded) // 4)
                    held += 1
                    if not again[-1]:
                        ids.append(coded)
                        held += len(coded) // 4
                    if held >= ROW_IDS:
                        yield row(part, number, docs, lengths, again, ids)
                        number, held, docs, lengths, again, ids = number + 1, 0, [], [], [], []
        if docs:
            yield row(part, number, docs, lengths, again, ids)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Write the token ids of all whole texts, in ascending order of doc_id, below ``path``.

    ``docs``: doc_id and text; other columns are not read. ``tokenizer_file``: a byte-level BPE
    without a prefix space, as the tokenizers library stores it; only the driver reads it.
    ``end_id`` follows each document. A null text counts as empty. Rows with one doc_id are kept,
    in any order; a null doc_id comes first.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(returns_memory(_write_task(definition, end_id)), FILE_SCHEMA).write.parquet(path))


def _read_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            ids, lengths = decode_row(row["payload"]).astype("<u4"), np.array(row["lengths"])
            ends = np.cumsum(np.where(row["again"], 0, lengths))  # in the coded ids
            offsets = np.cumsum(lengths) - lengths
            cuts = np.flatnonzero(np.diff(offsets // IDS_AT_ONCE)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(lengths)]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"][first:last], pa.int64()), pa.array(row["before"] + offsets[first:last], pa.int64()),
                     pa.array([ids[b - n:b].tobytes() for b, n in zip(ends[first:last], lengths[first:last])], pa.binary())],
                    names=["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode files that ``write_token_files`` wrote: doc_id, start, and ids as little-endian uint32.

    ``start`` is the number of ids of all documents before this one.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    order = Window.orderBy("part", "row")  # a row for each two million ids
    starts = files.select("part", "row", (F.sum("n_ids").over(order) - F.col("n_ids")).alias("before"))
    # join the few rows before they are decoded, so that no ids are shuffled
    return (files.join(F.broadcast(starts), ["part", "row"])
            .mapInArrow(returns_memory(_read_task), "doc_id bigint, start bigint, ids binary"))


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of ``docs`` to new files in the shared folder and describe them as read back.

    Returns doc_id, start, n_tokens and the crc32 of each document's ids.
    """
    path = job_dir(docs.sparkSession, "token_files")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return tokenized(read_table(spark, base_dir, "documents"))
