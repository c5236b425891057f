"""Stages of corpus preparation on odd rows; all texts are made up for the tests."""

import numpy as np
import pytest

from answerwise.llm import decontamination, near_duplicates


def some_words(seed, n, of=400):
    return [f"w{k}" for k in np.random.default_rng(seed).integers(0, of, n)]


def test_benchmark_hits_do_not_depend_on_blocks(spark):
    text = some_words(8, 100)
    items = spark.createDataFrame([(None, " ".join(text[:30])), ("a", " ".join(text[25:60])), (None, " ".join(text[80:95])),
                                   ("b", " ".join(text[81:96]))], "item_id string, text string")
    docs = spark.createDataFrame([(1, " ".join(text)), (1, "one two three"), (1, " ".join(text[:12])), (None, " ".join(text[80:95])),
                                  (None, None), (2, " ".join(text)), (2, " ".join(text))], "doc_id int, text string")
    whole, parts = (sorted(map(repr, decontamination.benchmark_hits(docs, items, block_words=n).collect()))
                    for n in (500_000, 20))
    assert whole == parts and len(whole) == 7


def test_texts_that_reach_a_large_group_through_few_members(spark):
    base = some_words(1, 200, 10**6)
    texts = [" ".join(base[:k % 150] + [f"new{k}"] + base[k % 150 + 1:]) for k in range(150)]
    edge = base[:150] + some_words(2, 17, 10**6)              # similar to short members only
    texts += [" ".join(base[:165]), " ".join(edge), " ".join(some_words(3, 60, 10**6))]
    sets = [{tuple(t.split()[k:k + 3]) for k in range(len(t.split()) - 2)} for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if group[b] < group[a] and 100 * len(x & y) >= 80 * len(x | y):
                    group[a], changed = group[b], True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.duplicate_groups(docs, 3, 80).collect()}
    assert got == dict(enumerate(group))
    assert len(set(group)) == 2


def test_pipeline_on_odd_rows(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    english = ("the cat and the dog were in the house with all of their friends when it began to rain on the town {} "
               "so they stayed there and told each other what had happened to them that day {} until the sun came out")
    german = "der hund und die katze waren in dem haus mit allen ihren freunden als es auf die stadt {} zu regnen begann"
    passage = " ".join(some_words(5, 20))
    rows = [(k, english.format(*some_words(k, 2)) + " " + " ".join(some_words(k + 100, 30)), "en", f"s{k % 3}", 1, "clash")
            for k in range(40)]
    rows += [(k, german.format("k") + " " + " ".join(some_words(k, 20)), "de", None, None, None) for k in range(40, 60)]
    rows += [(100, rows[0][1], "en", "s0", 1, ""), (101, "", "en", "s0", 0, ""), (102, None, None, None, None, None),
             (103, passage, "en", "s1", 1, ""), (104, rows[1][1] + " write to ann@example.org please", "en", "s1", 1, "")]
    docs = spark.createDataFrame(rows + [rows[3]], "doc_id long, text string, lang string, source string, n_chars long, row string")
    for table, name in ((docs, "documents"), (spark.createDataFrame([("i", passage)], "item_id string, text string"), "benchmark")):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in out}
    assert ids <= {r[0] for r in rows} and not ids & {100, 101, 102, 103}
    assert len(ids & set(range(60))) >= 40 and all(r["repeats"] > 0 for r in out)
    assert not any("ann@example.org" in r["text"] for r in out)
    assert set(out[0].asDict()) == {*docs.columns, "repeats"}
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{tmp_path}/benchmark.parquet").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
