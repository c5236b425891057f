"""Packing of tokenised documents, on small rows that include odd ones."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from answerwise.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def texts():
    # made up for the test
    return ["It's 12 o'clock.  We'll   see\n\n \tthen ", "", None, "x" * 3000, " " * 5000, "é²ⅷ½ 漢字    \U0001f600",
            "word " * 5000, "a b c " * 900, "a b c " * 900, "<|endoftext|> stays text", "\r\n\x1c\x85 a", "I'LL DON'T 3rd_x"]


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def pieces(spark, texts, **kwargs):
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)
    return packing.token_pieces(docs, os.path.join(FOLDER, packing.RANKS), **kwargs)


def test_sequences_hold_every_document_once(spark, texts, ids):
    packed = packing.pack(pieces(spark, texts, capacity=256), capacity=256, bucket_tokens=1000)
    rows = packed.collect()
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.sequences(packed).collect()}
    assert all(0 < len(s) <= 256 for s in whole.values())
    got = {k: [] for k in range(len(texts))}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(got[r["doc_id"]])
        assert r["piece"] == 0 or r["length"] == 256
        got[r["doc_id"]] += whole[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
    assert got == dict(enumerate(ids))
    assert sum(map(len, whole.values())) == sum(map(len, ids))


def test_few_sequences_and_all_rows_are_kept(spark):
    lengths = np.random.default_rng(5).integers(1, 101, 6000)
    lengths[::3] = 34                                        # a third of all rows is alike
    rows = spark.createDataFrame([(None, int(n)) for n in lengths], "doc_id long, length long").repartition(4)
    packed = packing.pack(rows, capacity=100, bucket_tokens=20000)
    assert sorted(r["length"] for r in packed.collect()) == sorted(lengths.tolist())
    ends = packed.groupBy("sequence_id").agg(F.max(F.col("offset") + F.col("length")).alias("end"),
                                             F.sum("length").alias("length"))
    assert ends.where("end != length or end > 100").count() == 0
    bound = packing.fewest_sequences(np.bincount(lengths, minlength=101))
    assert bound <= ends.count() <= 1.01 * bound + 1


def test_bound_never_exceeds_the_best_packing():
    def fewest(lengths, capacity):
        best = [0] + [len(lengths)] * (2 ** len(lengths) - 1)          # over all subsets
        fits = [s for s in range(1, 2 ** len(lengths)) if sum(n for k, n in enumerate(lengths) if s >> k & 1) <= capacity]
        for chosen in range(1, 2 ** len(lengths)):
            best[chosen] = 1 + min(best[chosen & ~s] for s in fits if s & chosen == s)
        return best[-1]
    rng = np.random.default_rng(3)
    met = 0
    for _ in range(30):
        lengths = rng.integers(1, 13, 7)
        bound, best = packing.fewest_sequences(np.bincount(lengths, minlength=13)), fewest(lengths.tolist(), 12)
        assert bound <= best <= len(packing.best_fit_decreasing(lengths, 12)[2])
        met += bound == best
    assert met >= 25
    assert packing.fewest_sequences(np.bincount([7] * 9, minlength=13)) == 9


def test_odd_tables(spark, texts, ids):
    none = pieces(spark, texts).limit(0)
    assert packing.pack(none).count() == 0
    twice = pieces(spark, [texts[0]]).select("doc_id", "length", F.crc32("ids").alias("crc"), F.lit("x").alias("offset"))
    rows = packing.pack(twice.union(twice)).collect()
    assert [r["crc"] for r in rows] == [zlib.crc32(np.array(ids[0], "<u4").tobytes())] * 2
    assert sorted(r["offset"] for r in rows) == [0, len(ids[0])]
    with pytest.raises(Exception, match="length"):
        packing.pack(none.select("length").union(spark.range(1))).count()
