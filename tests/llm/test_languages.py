"""Predicted languages against plain compression of each text with each dictionary."""

import random

import zstandard

from reelrank.llm import languages

WORDS = {"en": "the weather was fine and they went down to their friends with boats".split(),
         "de": "das wetter war schön und sie gingen mit ihren freunden zum hafen".split(),
         "es": "el tiempo era bueno y bajaron al puerto con sus amigos para ver".split()}


def sizes(text, dictionaries):
    data = text.lower().encode()
    out = []
    for content in dictionaries.values():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        coder = zstandard.ZstdCompressor(level=languages.LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)
        out.append(sum(len(coder.compress(data[i:i + languages.PIECE] * 2)) for i in range(0, len(data), languages.PIECE)))
    return out


def test_the_smallest_output_wins(spark):
    choose = random.Random(7)
    rows = [(n, " ".join(choose.choices(WORDS[lang], k=choose.choice([1, 3, 20, 4000]))), lang) for n, lang in enumerate(list(WORDS) * 25)]
    rows += [(100, " ".join(WORDS["en"] + WORDS["de"]), None), (101, None, "de"), (102, "", None), (103, "7 + 7", "en"), (104, "ÀÉ", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    dictionaries = languages.learn_dictionaries(docs)
    found = {r.doc_id: r for r in languages.identify_languages(docs, dictionaries).collect()}
    assert len(found) == len(rows) and set(dictionaries) == set(WORDS)
    for doc_id, text, _ in rows:
        got = found[doc_id]
        if doc_id in (101, 102, 103):
            assert (got.lang_pred, got.score, got.accepted) == ("und", 0.0, False)
            continue
        expected = sizes(text, dictionaries)
        best, second = sorted(expected)[:2]
        assert got.lang_pred == list(dictionaries)[expected.index(best)]
        assert got.accepted == ((second - best) / best >= languages.MIN_MARGIN)
    right = [found[n].lang_pred == lang for n, text, lang in rows[:75] if " " in text]
    assert sum(right) > 0.95 * len(right)
