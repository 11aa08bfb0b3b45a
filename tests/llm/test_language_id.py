"""Language identification: the codes, accuracy on texts not learnt from, and odd rows."""

import numpy as np
import pytest

from starmart.llm import language_id as L
from starmart.llm.jobs import document_languages


@pytest.mark.parametrize("languages,apart", [(2, 1), (4, 4), (6, 16), (12, 8), (40, 12)])
def test_codewords_differ_in_many_bits(languages, apart):
    code = L.codewords(languages)
    assert len(code) == languages and set(np.unique(code)) == {-1, 1}
    assert min((code[i] != code[j]).sum() for i in range(languages) for j in range(i)) >= apart
    assert not (np.abs(code.sum(axis=0)) == languages).any()


def test_grams_stay_inside_words():
    buckets, owner = L.grams(["ab", "", "é-Ab1", "12"])
    first, second = set(buckets[owner == 0].tolist()), set(buckets[owner == 2].tolist())
    assert first <= second and not {1, 3} & set(owner.tolist())


def test_one_wrong_bit_is_corrected():
    code = L.codewords(4)
    model = L.LanguageModel(list("abcd"), code, np.zeros((L.BUCKETS, code.shape[1])), np.full(code.shape, 1 / code.shape[1]))
    for language in range(4):
        for wrong in range(code.shape[1]):
            evidence = 5.0 * code[language]
            evidence[wrong] *= -1
            object.__setattr__(model, "evidence", lambda texts, e=evidence: e[None, :])
            assert model.decoded(["text"])[0].tolist() == [language]


def test_held_out_accuracy(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, small).join(docs, "doc_id").where("held_out").toPandas()
    assert len(found) > 200 and (found.lang == found.lang_pred).mean() > 0.98
    assert found.score.between(0, 1).all()


def test_mixed_text_is_ambiguous(spark):
    lines = [(i, lang, text * 3) for i in range(30) for lang, text in (("en", "the thing with which "), ("de", "ich nicht schon auch "))]
    model = L.fit(spark.createDataFrame(lines, "doc_id long, lang string, text string"))
    texts = [(1, "which thing"), (2, "nicht auch"), (3, "zz"), (4, "THE")]
    found = {r.doc_id: r for r in L.identified(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 4)] == ["en", "de", "en"]
    assert found[3].ambiguous and not found[1].ambiguous


def test_odd_rows(documents, odd_rows, spark):
    model = L.fit(spark.createDataFrame([(1, "one word", "en"), (2, None, "xx"), (3, "x", None), (None, "y", "fr")], "doc_id long, text string, lang string"))
    assert model.languages == ["en", "xx"]
    found = L.identified(documents(odd_rows), model).collect()
    assert len(found) == len(odd_rows)
    assert {r.lang_pred for r in found if r.doc_id in (1, 2, 3)} == {L.UNKNOWN}
    assert {r.lang_pred for r in found if r.doc_id in (4, 5, 9)} <= {"en", "xx"}
    assert L.identified(documents(odd_rows).limit(0), model).collect() == []


def test_nothing_to_learn_from(documents, spark):
    model = L.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    row = L.identified(documents([(1, "some words")]), model).first()
    assert (row.lang_pred, row.score) == (L.UNKNOWN, 0.0)
    one = L.from_counts(["en"], np.ones((1, L.BUCKETS)))
    assert L.identified(documents([(1, "some words")]), one).first().lang_pred == "en"
