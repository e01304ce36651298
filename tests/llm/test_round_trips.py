"""Archives and token files written and read back, mixing, languages and scores on small rows."""

import collections
import gzip
import hashlib
import math
import os
import zlib
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import languages, mixing, scoring, token_files, warc

TEXTS = [(5, "The rain  fell. It's 10 o'clock\n\n now  \n"), (1, None), (3, ""), (2, "été <|endoftext|> x" * 40), (9, "a " * 3000), (6, "a  <|endoftext|> b <|endoftext|>"),
         (5, "again"), (None, "no id")]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(d, t, "clash") for d, t in TEXTS], "doc_id bigint, text string, start string")


@pytest.mark.parametrize("ids", [[], [2], [7] * 9000, list(range(50_000)), [1, 2, 3] * 3000 + [60_000]])
def test_coded_ids_come_back(ids):
    payload = token_files.encode_row(np.array(ids, np.int64))
    assert token_files.decode_row(payload).tolist() == ids
    if ids:
        last = (len(ids) - 1) // token_files.BLOCK_IDS
        assert token_files.decode_row(payload, last).tolist() == ids[last * token_files.BLOCK_IDS:]  # needs no other block
        assert token_files.decode_row(payload, 0, 1).tolist() == ids[:token_files.BLOCK_IDS]
        checksum = 4 + 8
        with pytest.raises(ValueError):
            token_files.decode_row(payload[:checksum] + bytes([payload[checksum] ^ 1]) + payload[checksum + 1:])


def test_token_files(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_IDS", 500)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((str(d), len(ids := tokenizer.encode(t or "", add_special_tokens=False).ids + [2]),
                   zlib.crc32(np.array(ids, "<u4").tobytes())) for d, t in TEXTS)
    rows = token_files.tokenized(docs).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in rows) == want
    in_order = sorted(rows, key=lambda r: r.start)
    assert [r.doc_id for r in in_order] == [None, 1, 2, 3, 5, 5, 6, 9]
    assert [r.start for r in in_order] == [sum(r.n_tokens for r in in_order[:i]) for i in range(len(in_order))]
    assert token_files.tokenized(docs.limit(0)).count() == 0


def test_repeated_documents_are_coded_once(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "ROW_IDS", 20)  # some copies fall into the next row
    monkeypatch.setattr(token_files, "IDS_AT_ONCE", 16)
    coded = []
    monkeypatch.setattr(token_files, "encode_row", lambda ids, encode=token_files.encode_row: coded.append(len(ids)) or encode(ids))
    monkeypatch.setattr(token_files, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = ["one two three"] * 30 + [None, "", "four"] + ["five six"] * 9
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = SimpleNamespace(value=file.read())
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    written = [row.to_pylist()[0] for row in token_files._write_task(definition, 2)(iter([batch.slice(0, 7), batch.slice(7)]))]
    rows, before = [], 0
    for row in written:
        rows.append(pa.RecordBatch.from_pylist([{**row, "before": before}]))
        before += row["n_ids"]
    read = [doc for piece in token_files._read_task(iter(rows)) for doc in piece.to_pylist()]
    tokenizer = Tokenizer.from_str(definition.value)
    want = [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for text in texts]
    assert [doc["ids"] for doc in read] == want and [doc["doc_id"] for doc in read] == list(range(len(texts)))
    assert [doc["start"] for doc in read] == [sum(map(len, want[:n])) // 4 for n in range(len(want))]
    assert len(written) > 1 and sum(coded) < before / 3


def test_decoded_ids_are_not_shuffled(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "ROW_IDS", 3)
    texts = spark.createDataFrame([(n, "some words " * n) for n in range(6)], "doc_id bigint, text string")
    token_files.write_token_files(texts, str(tmp_path / "ids"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        read = token_files.read_token_files(spark, str(tmp_path / "ids"))
        plan = read._jdf.queryExecution().executedPlan().toString()
        rows = sorted(read.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan
    assert [row.start for row in rows] == [sum(len(row.ids) // 4 for row in rows[:n]) for n in range(6)]


def test_archives(spark, tmp_path):
    long = "<p>é WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n</p>" * 40
    rows = [(1, "http://a/ b", long), (4, None, long), (3, "http://c", long), (7, "http://d", "x" * 999), (8, "http://e", "x" * 999),
            (9, "http://f", None), (10, "http://g", "")]
    path = str(tmp_path / "archives")
    warc.write_captures(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    captures = warc.read_captures(spark, path).collect()
    assert len(captures) == len(rows)
    for c in captures:
        page = int(c.metadata.fields.split()[1])
        html = (next(h for p, _, h in rows if p == page) or "").encode()
        assert (c.response.payload_bytes, c.response.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert c.request.fields.startswith("GET ")
        if page in (1, 3):
            assert (c.response.type, c.response.payload, c.response.refers_to) == ("revisit", None, "<urn:page:4>")
        else:
            assert (c.response.type, bytes(c.response.payload)) == ("response", html)


@pytest.mark.parametrize("piece", [7, 1 << 16])
def test_archives_of_one_or_many_members(monkeypatch, piece):
    monkeypatch.setattr(warc, "PIECE_BYTES", piece)
    bodies = [b"", b"x" * 5000, "é\r\n\r\nWARC/1.1\r\n\r\n".encode() * 9]
    records = [b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <r:%d>\r\nContent-Length: %d\r\n\r\nHTTP/1.1 200 OK\r\n\r\n%s\r\n\r\n"
               % (i, len(body) + 19, body) for i, body in enumerate(bodies)]
    for file in (b"".join(records), gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records)), b""):
        assert [(r[0], r[6]) for r in warc.parse_records(file)] == [(f"<r:{i}>", b) for i, b in enumerate(bodies) if file]
    with pytest.raises(ValueError):
        list(warc.parse_records(records[1][:-100]))


def test_large_pages_fill_fewer_records_a_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 50_000)
    path = str(tmp_path / "archives")
    df = spark.range(12).selectExpr("id page_id", "'u' url", "repeat(string(id % 10), 20000) html").coalesce(1)
    warc.write_captures(df, path)
    assert len(list((tmp_path / "archives").glob("part-*"))) >= 5
    assert warc.read_captures(spark, path).count() == 12


def test_mixture_meets_its_target(spark):
    rows = [(i, "big" if i < 800 else "mid" if i < 1000 else None, "w " * (1 + i % 3)) for i in range(1050)] + [(5000, "none", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    seen = collections.Counter(r.doc_id for r in mixing.mix_sources(df, max_repeats=3.0).collect())
    assert set(seen) == {r[0] for r in rows}  # the largest source once, and no document left out
    assert all(seen[i] == 1 for i in range(800)) and all(seen[i] in (3, 4) for i in range(1000, 1050))
    drawn = mixing.mix_sources(df, entropy=1.0, budget=900).select("source", "_mix.tokens", "_mix.weight").collect()
    tokens, weights = collections.Counter(), {}
    for r in drawn:
        tokens[r.source] += r.tokens
        weights[r.source] = r.weight
    weights.pop("none")
    assert math.isclose(-sum(w * math.log(w) for w in weights.values()), 1.0, abs_tol=1e-4)
    assert all(0 <= tokens[s] - 900 * w + 1e-3 < 3.01 for s, w in weights.items())
    assert mixing.mix_sources(df.limit(0), max_repeats=2.0).count() == 0


def test_pipeline_lifts_small_sources(spark):
    df = spark.createDataFrame([(i, "big" if i < 900 else "small", "w w") for i in range(910)], "doc_id bigint, source string, text string")
    seen = collections.Counter(r.doc_id for r in corpus_pipeline.mixed_sources(spark, df, "").collect())
    assert all(seen[i] == 1 for i in range(900)) and 39 <= sum(seen[i] for i in range(900, 910)) <= 40


def test_languages_and_odd_texts(spark):
    english = "the weather was fine and they went down to the harbour with their friends to see the boats "
    german = "das wetter war schön und sie gingen mit ihren freunden zum hafen hinunter um die boote zu sehen "
    df = spark.createDataFrame([(i, (english if i % 2 else german)[i % 7:] * 3, "en" if i % 2 else "de") for i in range(40)]
                               + [(90, None, "en"), (91, "12 !?", None), (92, "", "de")], "doc_id bigint, text string, lang string")
    found = languages.identify_languages(df, languages.learn_dictionaries(df)).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in found)
    assert {r.accepted for r in found if r.doc_id >= 90} == {False}
    assert {r.lang_pred for r in languages.identify_languages(df, {}).collect()} == {"und"}


@pytest.mark.parametrize("asked, slice_bytes", [(1 << 22, 16 << 20), (1, 12)])
def test_scores_match_plain_counts(spark, monkeypatch, asked, slice_bytes):
    monkeypatch.setattr(scoring, "ASKED_TOKENS", asked)  # copies of each segment
    monkeypatch.setattr(scoring, "SLICE_BYTES", slice_bytes)
    train = ["the cat sat", "The cat ran to the cat", None, "a b c"]
    texts = [(1, "the cat sat"), (1, "the cat sat"), (2, None), (3, "sat unknown the"), (4, "cat the sat")]
    model = scoring.learn_counts(spark.createDataFrame([(t,) for t in train], "text string"))
    counts = collections.Counter(w for t in train for w in (t or "").lower().split() + ["</s>"])
    total, kinds = sum(counts.values()), len(counts)
    rows = scoring.score_texts(spark.createDataFrame(texts, "doc_id bigint, text string"), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (dict(texts)[r.doc_id] or "").split() + ["</s>"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, abs_tol=1e-9) and r.score < 0
    score = {r.doc_id: r.score for r in rows}
    assert score[1] > score[4]  # the same words in an order that was learned


def test_a_large_segment_keeps_every_ngram():
    hashes = np.random.default_rng(5).integers(0, 1 << 64, 3_000_000, np.uint64)
    rows = [(3, size, scoring._packed_hashes(np.sort(part)), scoring._packed(np.full(len(part), count)))
            for size, part, count in ((2, hashes[:-10], 1), (1, hashes[-10:], 9))]
    built = scoring._build_segment(pd.DataFrame(rows, columns=["segment", "size", "hashes", "counts"])).iloc[0]
    levels = scoring._stored_levels(np.frombuffer(built.bits, np.uint8), hashes)
    assert levels[:-10].min() == 1 and levels[-10:].min() == 4
    assert (built.n_words, built.n_tokens) == (10, 90)
