import math

import pytest
from pyspark.sql import functions as F
from answerwise.operators import tfidf
from answerwise.plans import tag_groups
from conftest import data_dir

JOBS = {"tag_tokens": tag_groups.tag_tokens_job, "tag_idf": tag_groups.tag_idf_job,
        "tag_tfidf": tag_groups.tag_tfidf_job, "standard_scale": tag_groups.standard_scale_job}


def _catalogue(spark, rows):
    return spark.createDataFrame(rows, "content_id long, tags string")


def test_token_rules(spark):
    rows = [(1, "Grammar GRAMMAR\tgrammar"), (2, " 7  12 "), (3, "Straße"), (4, "ＡＢｃ"),
            (5, None), (6, "a_b,cd-ef"), (7, "Éé"), (8, "m² x½y,ⅷⅷ ½")]
    got = {r.content_id: r.tokens for r in tfidf.tag_tokens(_catalogue(spark, rows)).collect()}
    assert got[1] == ["grammar", "grammar", "grammar"]
    assert got[2] == ["12"]
    assert got[3] == ["straße"]
    assert got[4] == ["ａｂｃ"]
    assert got[5] == []
    assert got[6] == ["a_b", "cd", "ef"]
    assert got[7] == ["éé"]
    assert got[8] == ["m²", "x½y", "ⅷⅷ"]


def test_tfidf_worked_example(spark):
    cat = _catalogue(spark, [(10, "11 12"), (11, "11 11 7"), (12, "13"), (13, None)])
    toks = tfidf.tag_tokens(cat)
    idf = {r.term: r.idf for r in tfidf.tag_idf(toks).collect()}
    assert idf["11"] == pytest.approx(1.510826, abs=1e-6)
    assert idf["12"] == pytest.approx(1.916291, abs=1e-6)
    w = {(r.content_id, r.term): r.weight for r in tfidf.tag_tfidf(toks, tfidf.tag_idf(toks)).collect()}
    assert w[(10, "11")] == pytest.approx(0.619130, abs=1e-6)
    assert w[(10, "12")] == pytest.approx(0.785288, abs=1e-6)
    assert w[(11, "11")] == pytest.approx(1.0)
    assert (13, "11") not in w
    weights = tfidf.tag_tfidf(toks, tfidf.tag_idf(toks))
    dense = {(r.content_id, r.term): r.scaled for r in
             tfidf.standard_scale_dense(toks, weights, tfidf.term_moments(weights, 4)).collect()}
    assert dense[(12, "13")] == pytest.approx(1.732051, abs=1e-6)
    assert dense[(10, "13")] == pytest.approx(-0.577350, abs=1e-6)
    assert len(dense) == 4 * 3


def test_constant_term_scales_to_zero(spark):
    cat = _catalogue(spark, [(1, "ab"), (2, "ab"), (3, "ab")])
    toks = tfidf.tag_tokens(cat)
    weights = tfidf.tag_tfidf(toks, tfidf.tag_idf(toks))
    dense = tfidf.standard_scale_dense(toks, weights, tfidf.term_moments(weights, 3)).collect()
    assert all(r.scaled == 0.0 for r in dense)


def test_empty_vocabulary_is_an_error(spark):
    cat = _catalogue(spark, [(1, "7"), (2, None), (3, " ")])
    with pytest.raises(tfidf.EmptyVocabularyError):
        tfidf.tag_idf(tfidf.tag_tokens(cat))


def test_vectors_agree_with_long_form(spark):
    enc = tag_groups.encoding_for(spark, data_dir("sf0.001"))
    long_w = {(r.content_id, r.term): r.weight for r in enc.weights.collect()}
    for r in enc.vectors.select("content_id", "tfidf").collect():
        norm = math.sqrt(sum(v * v for v in r.tfidf.toArray()))
        assert norm == pytest.approx(1.0) or norm == 0.0
    norms = {}
    for (cid, _), w in long_w.items():
        norms[cid] = norms.get(cid, 0.0) + w * w
    assert all(v == pytest.approx(1.0) for v in norms.values())
    assert enc.tokens.where(F.size("tokens") == 0).count() + len(norms) == enc.n_questions
