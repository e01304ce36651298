"""All stages of the corpus pipeline on small tables."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture
def tables(spark, tmp_path):
    def write(docs):
        spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write


PASSAGE = "which of these seven old bridges was the last one to be built across the river before the war"


def texts(words, n, seed):
    choose = random.Random(seed)
    return [" ".join(choose.choices(words, k=60)) + "." for _ in range(n)]


def test_each_stage_drops_what_it_should(spark, tables):
    english = "the weather was fine and they went down to harbour with their friends old boats seen from hill over town".split()
    german = "das wetter war schön und sie gingen mit ihren freunden zum hafen hinunter um alte boote zu sehen über der stadt".split()
    docs = [(i, t, "en", "web") for i, t in enumerate(texts(english, 40, 1))]
    docs += [(100 + i, t, "de", "books") for i, t in enumerate(texts(german, 8, 2))]
    docs += [(200, docs[3][1], "en", "web"), (201, docs[3][1].replace("weather", "sky", 1), "en", "web")]  # a copy, and nearly one
    docs += [(300, f"{docs[5][1]} {PASSAGE}", "en", "web"), (301, None, "en", "web"), (302, "1 2 3", None, None)]
    docs += [(303, " ".join(texts(english, 1, 5)) * 300, "en", "web")]
    out = corpus_pipeline.run(spark, tables(docs)).toPandas().sort_values("start")
    kept = set(range(40)) | set(range(100, 108)) | {303}
    assert set(out["doc_id"]) == kept
    assert out["start"].tolist() == [0, *out["n_tokens"].cumsum()[:-1]]
    seen = out["doc_id"].value_counts()
    assert (seen[[i for i in kept if i < 40]] == 1).all() and (seen[list(range(100, 108))] >= 3).all()


def test_an_empty_table(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
