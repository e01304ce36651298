"""Byte-pair encoding in linear time, and its inverse.

Merging pairs by priority, as the method is usually stated, costs a heap for every word.
Its result can be had from left to right instead. An Aho-Corasick automaton finds the
longest token that begins at each byte of a word. A token may follow another only if the
merges would have left the boundary between the two alone; this depends on the two tokens
only and is kept in a table. Where no token fits after the last one, the encoder takes that
one back and tries the next shorter. Each prefix of a word has one encoding, so a position
without a way on is never tried again, and the whole takes time in proportion to the word.

Decoding reads the bytes of each id from one long string through a table of offsets.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table
from reelrank.llm.words import in_slices

#: How byte-level vocabularies split a text before merging; merges never cross these pieces.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space between white space, or between white space and the end: it belongs to what is before it.
INNER_SPACE = r"\s (?:\s|\Z)"
REMEMBERED = 300_000  # words whose ids a task keeps, and pairs of tokens


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes in order for those from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Vocabulary:
    """Tokens as bytes, their merges, and the special tokens of a byte-level BPE definition."""

    def __init__(self, definition: str):
        whole = json.loads(definition)
        model, before = whole["model"], whole.get("pre_tokenizer") or {}
        special = whole.get("added_tokens") or []
        if (model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or whole.get("normalizer") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
            raise ValueError("not a byte-level BPE without prefix space and normalizer")
        byte_of = _printable_bytes()
        self.special = {t["content"]: t["id"] for t in special}
        self.pieces = [b""] * (1 + max([*model["vocab"].values(), *self.special.values()]))
        for token, number in model["vocab"].items():
            self.pieces[number] = bytes(map(byte_of.__getitem__, token))
        self.ordinary = [number for token, number in model["vocab"].items() if token not in self.special]
        for token, number in self.special.items():
            self.pieces[number] = token.encode()
        self.merges: dict[tuple[int, int], int] = {}  # two neighbours: when they merge
        self.made = [-1] * len(self.pieces)  # when a token is merged; never for single bytes
        self.halves: list[tuple[int, int] | None] = [None] * len(self.pieces)
        for turn, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            halves = model["vocab"][left], model["vocab"][right]
            merged = model["vocab"][left + right]
            if max(self.made[halves[0]], self.made[halves[1]]) >= turn or self.halves[merged]:
                raise ValueError("merges do not build on earlier ones")
            self.merges[halves], self.made[merged], self.halves[merged] = turn, turn, halves


class PairEncoder:
    """Encodes texts with a vocabulary; remembers words and pairs of tokens that it has met."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick
        import regex

        self.vocabulary = vocabulary
        self.sizes = [len(piece) for piece in vocabulary.pieces]
        self.automaton = ahocorasick.Automaton()
        for number in vocabulary.ordinary:
            self.automaton.add_word(vocabulary.pieces[number].decode("latin-1"), number)
        self.automaton.make_automaton()
        number_of = {vocabulary.pieces[number]: number for number in vocabulary.ordinary}
        if not all(bytes([b]) in number_of for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        self.shorter = [-1] * len(self.sizes)  # the longest other token that a token begins with
        for piece, number in number_of.items():
            self.shorter[number] = next((number_of[piece[:n]] for n in range(len(piece) - 1, 0, -1)
                                         if piece[:n] in number_of), -1)
        self.split = regex.compile(PIECES).findall
        self.inner_space = regex.compile(INNER_SPACE).search
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.compatible = _Remembered(lambda pair: self.fits(*pair))
        self.after_space, self.first = _Remembered(self._encode_after_space), _Remembered(self._encode_part)

    def fits(self, left: int, right: int) -> bool:
        """Whether the merges leave the boundary between these two tokens as it is.

        Undoes the merges of both, last one first. At each moment one part of either side touches the
        boundary; had these two been due to merge before the next merge of either, they would have.
        """
        merges, made, halves = self.vocabulary.merges, self.vocabulary.made, self.vocabulary.halves
        until = len(merges)  # the parts at the boundary stay as they are before this turn
        while True:
            if merges.get((left, right), until) < until:
                return False
            if made[left] > made[right]:
                until, left = made[left], halves[left][1]
            elif halves[right]:
                # equal merges happen from left to right: one over the boundary comes before this one
                until, right = made[right] + 1, halves[right][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """The tokens that all merges within ``piece`` lead to."""
        sizes, shorter, compatible, end = self.sizes, self.shorter, self.compatible, len(piece)
        longest = [-1] * (end + 1)
        for last, token in self.automaton.iter(piece.decode("latin-1")):
            longest[last + 1 - sizes[token]] = token  # longer ones end later
        done, before, at, token, blocked = [], -1, 0, longest[0], set()
        while at < end:
            while token >= 0:
                to = at + sizes[token]
                if to not in blocked and (before < 0 or compatible[before, token]):
                    break
                token = shorter[token]
            if token >= 0:
                done.append(token)
                before, at, token = token, to, longest[to]
            else:
                blocked.add(at)
                token = done.pop()
                at -= sizes[token]
                before, token = done[-1] if done else -1, shorter[token]
        return done

    def _encode_part(self, text: str) -> bytes:
        ids = [token for piece in self.split(text) for token in self.encode_piece(piece.encode())]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_after_space(self, word: str) -> bytes:
        return self._encode_part(" " + word)

    def _encode_ordinary(self, text: str) -> bytes:
        if self.inner_space(text):
            return b"".join(map(self.first.__getitem__, self.split(text)))
        first, *words = text.split(" ")  # no piece holds a space but at its start
        return self.first[first] + b"".join(map(self.after_space.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        for memory in (self.after_space, self.first, self.compatible):
            if len(memory) > REMEMBERED:
                memory.clear()
        if self.specials is None or not self.specials.search(text):
            return self._encode_ordinary(text)
        special = self.vocabulary.special
        return b"".join(np.array([special[part]], "<u4").tobytes() if part in special else self._encode_ordinary(part)
                        for part in self.specials.split(text))


class _Remembered(dict):
    """Results of a function, computed when first asked for."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        self[key] = value = self.compute(key)
        return value


class OffsetTable:
    """The bytes of all tokens in a row, and where each begins."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
        self.begins = np.concatenate(([0], np.cumsum([len(piece) for piece in vocabulary.pieces])))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the ids; an id outside the vocabulary raises ``IndexError``."""
        begins = self.begins[ids]
        sizes = self.begins[ids.astype(np.int64) + 1] - begins
        ends = np.cumsum(sizes)
        return self.bytes[np.arange(sizes.sum()) + np.repeat(begins - ends + sizes, sizes)].tobytes()


def _encode_task(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(Vocabulary(definition.value))
        for whole in batches:
            for batch in in_slices(whole, "text"):
                ids = pa.array([encoder.encode(text or "") for text in batch.column("text").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return run


def _decode_task(definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = OffsetTable(Vocabulary(definition.value))
        for whole in batches:
            for batch in in_slices(whole, "ids"):
                texts = pa.array([table.decode(np.frombuffer(ids or b"", "<u4")).decode("utf-8", "replace")
                                  for ids in batch.column("ids").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "decoded"])

    return run


def _definition(spark: SparkSession, tokenizer_file: str | None):
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())  # a vocabulary: a few megabytes


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The token ids of all whole texts: ``(doc_id, ids)``, ids as little-endian 32-bit integers.

    ``docs``: doc_id and text; other columns are not read. A row for each row, whatever its
    doc_id; a null text counts as empty and has no ids. Names of special tokens in a text become
    those tokens. ``tokenizer_file``: a byte-level BPE as the tokenizers library stores it, read by
    the driver; without it, ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_encode_task(_definition(docs.sparkSession, tokenizer_file)), "doc_id bigint, ids binary"))


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Adds the text ``decoded`` to rows of ``(doc_id, ids)``.

    Null ids give an empty text. Bytes that are not UTF-8, as ids cut within a character leave, become
    the replacement character.
    """
    return (encoded.select("doc_id", "ids")
            .mapInArrow(_decode_task(_definition(encoded.sparkSession, tokenizer_file)),
                        "doc_id bigint, ids binary, decoded string"))


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the ids of all documents, and of the texts decoded from them."""
    return decode_ids(encode_texts(read_table(spark, base_dir, "documents"))).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
