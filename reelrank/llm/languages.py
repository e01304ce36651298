"""Language identification by compression.

A language's model is a zstandard dictionary of raw content: sample text of that
language. A text compresses best with the dictionary whose words and letter groups it
shares, so the language with the smallest output wins. Texts are compressed in pieces,
each against the plain dictionary; within one long frame a text would soon serve as its
own dictionary and hide the difference. Each piece is compressed with a copy of itself behind it: the copy costs
next to nothing, and lets a text of a few words shrink at all, which the format otherwise stores as it is.
Case is ignored. A text is rejected if the runner-up is too close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.tables import read_table
from reelrank.llm.workers import returns_memory

SAMPLE_DOCS = 400  # labelled documents per language, about
DICTIONARY_BYTES = 96 << 10
PIECE = 8192  # bytes of text compressed at once
LEVEL = 6
MIN_MARGIN = 0.002  # of the smallest size
LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, bytes]:
    """A dictionary for each value of lang, the most frequent first, from a sample of the labelled texts.

    ``labelled``: doc_id, text and lang. Of each language about ``sample_docs`` documents,
    chosen by a hash of the doc_id, give equal parts of ``DICTIONARY_BYTES``.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    keep = F.lit(False)
    for lang, n in counts.items():
        limit = min(1.0, sample_docs / n) * 1_000_000
        keep = keep | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < limit))
    share = max(256, DICTIONARY_BYTES // sample_docs)
    # a part from the middle of each sampled text; the sample only serves to build the dictionary
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - share) / 2)).cast("int")
    sample: dict[str, list[str]] = {lang: [] for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for r in labelled.where(keep).select("doc_id", "lang", F.substring("text", middle, F.lit(share)).alias("part")) \
            .orderBy("doc_id", "part").collect():
        sample[r.lang].append(r.part)
    return {lang: "\n".join(parts).lower().encode()[:DICTIONARY_BYTES] for lang, parts in sample.items()}


def _classify(dictionaries, min_margin: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = list(dictionaries)
        coders = [zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
            dict_data=_prepared(dictionaries[lang])) for lang in langs]
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py()
                if not langs or text is None or not LETTER.search(text):
                    rows.append(("und", 0.0, 0.0, False))
                    continue
                data = text.lower().encode()
                pieces = [2 * data[i:i + PIECE] for i in range(0, len(data), PIECE)]
                sizes = np.array([sum(len(coder.compress(p)) for p in pieces) for coder in coders])
                order = np.argsort(sizes, kind="stable")
                best = sizes[order[0]]
                margin = float(sizes[order[1]] - best) / best if len(langs) > 1 else 1.0
                # each byte saved doubles the odds
                odds = np.exp2(-np.minimum(sizes - best, 1000.0))
                rows.append((langs[order[0]], float(1 / odds.sum()), margin, margin >= min_margin))
            names = ["lang_pred", "score", "margin", "accepted"]
            types = [pa.string(), pa.float64(), pa.float64(), pa.bool_()]
            columns = list(zip(*rows)) or [[]] * 4
            kept = [n for n in batch.schema.names if n not in names]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + [
                pa.array(list(c), t) for c, t in zip(columns, types)], names=kept + names)

    return run


def _prepared(content: bytes) -> zstandard.ZstdCompressionDict:
    dictionary = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return dictionary


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes],
                       min_margin: float = MIN_MARGIN) -> DataFrame:
    """The language of each whole text.

    ``docs``: text and any further columns; those named like a result are replaced. Added:
    lang_pred; score, from 0 to 1, the winner's part of the odds; margin, by how much the
    runner-up's output is larger than the smallest; accepted, false if that is below
    ``min_margin``. A null text, or one without a letter, is ``und`` and not accepted, and
    so is every text if there are no dictionaries. Equal sizes go to the first of the
    dictionaries, and are not accepted.
    """
    docs = docs.drop("lang_pred", "score", "margin", "accepted")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(returns_memory(_classify(dictionaries, min_margin)),
                           f"{schema}, lang_pred string, score double, margin double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by their id: kept from learning to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_table(spark, base_dir, "documents")
    known = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), known).drop("text")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "margin", "accepted")
