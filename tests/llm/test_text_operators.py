"""Text operators against plain Python versions, on small rows that include odd ones.

All names, numbers, addresses and tokens below are made up for the tests.
"""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerwise.llm import (decontamination, language_id, language_model, licenses, mixing, near_duplicates, neighbours,
                            page_text, personal_data, urls)

VOCABULARY = [f"w{k}" for k in range(300)]


def words(seed, n):
    return [VOCABULARY[k] for k in np.random.default_rng(seed).integers(0, 300, n)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 120)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (3, 60, 118)]
    return [" ".join(base), " ".join(base).upper(), *near, " ".join(words(2, 400)), " ".join(words(3, 60)), "one two", "One\ttwo",
            "", "  \n", None, "é " * 50, " ".join(words(4, 20000)), "a"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").repartition(3)


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    def grams(t, n=4):
        w = (t or "").encode().lower().split()
        return {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}
    sets = [grams(t) for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.duplicate_groups(docs, 4, 85).collect()}
    assert got == {k: (len(x), group[k]) for k, x in enumerate(sets)}
    kept = near_duplicates.one_per_group(docs.union(docs), 4, 85)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert kept.columns == docs.columns
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_small_groups_are_compared_without_their_ngram_lists(spark, monkeypatch):
    # texts that share a few of their rarest words, which is too little for a link, and one pair of near copies
    rows = [(k, " ".join(VOCABULARY[j] for j in np.random.default_rng(k).permutation(300)[:100])) for k in range(20)]
    rows += [(30 + k, " ".join([*words(6, 100), f"end{k}"])) for k in range(2)]
    tables, kept = [], near_duplicates.stored

    def store(df):
        tables.append(kept(df))
        return tables[-1]
    monkeypatch.setattr(near_duplicates, "stored", store)
    for size in (0, 1000):
        monkeypatch.setattr(near_duplicates, "CROWDED", size)
        got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80)
        assert {r["doc_id"]: r["component_id"] for r in got.collect()} == {k: min(k, 30) for k, _ in rows}
        lists, tables[:] = sum(t.count() for t in tables if "rests" in t.columns), []
        assert (lists > 0) == (size == 0)


def test_ngrams_of_two_sets_of_unlike_size_make_no_entries(spark):
    rows = [(1, 10, [5, 6]), (2, 40, [5, 7]), (3, 11, [6, 7])]
    got = near_duplicates._shared_entries(spark.createDataFrame(rows, "node long, size long, prefix array<long>"), 80)
    assert sorted((r["gram"], r["node"], r["at"]) for r in got.collect()) == [(6, 1, 1), (6, 3, 0)]


def test_texts_without_an_id_link_others(spark):
    rows = [(k, " ".join(f"w{j}" for j in range(at, at + 100))) for k, at in ((1, 0), (None, 8), (2, 16), (None, 500))]
    got = near_duplicates.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1, 80).where("doc_id = 2")
    assert got.collect() == [(2, 100, 1)]


def test_benchmark_hits_match_window_search(spark, docs, texts):
    items = [(1, " ".join(words(2, 400)[50:75])), (2, "One, two"), (3, None), (4, "!"), (2, " ".join(words(1, 120)[:12]))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    want = {}
    for k, t in enumerate(texts):
        w, hit, found = split(t), set(), set()
        for i, item in items:
            v = split(item)
            n = min(10, len(v))
            for a in range(len(v) - n + 1 if v else 0):
                for b in range(len(w) - n + 1):
                    if w[b:b + n] == v[a:a + n]:
                        hit |= set(range(b, b + n))
                        found.add(str(i))
        want[k] = (len(w), len(hit), sorted(found))
    for block in (500_000, 20):                        # one automaton, or several
        rows = decontamination.benchmark_hits(docs, bench, block_words=block).collect()
        assert {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"]) for r in rows} == want
    clean = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark(docs, bench).collect()}
    assert 7 not in clean and clean[6] == texts[6] and len(clean[5].split()) == 375


def test_scores_match_exact_counts(docs, texts):
    tokens = [(t or "").encode().lower().split() + ["end"] for t in texts]
    seen = Counter(w for k, t in enumerate(tokens) if k % 3 for w in t)
    n, v = seen.total(), len(seen)
    rows = language_model.score_texts(docs, F.col("doc_id") % 3 != 0, common_words=40).collect()
    assert len(rows) == len(texts)
    for r in rows:
        t = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(w in seen for w in t), n)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
        assert r["score"] <= 0
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_scores_do_not_depend_on_the_parts_of_the_filter(spark):
    text = " ".join(f"v{k}" for k in np.random.default_rng(5).integers(0, 3000, 60000))
    docs = spark.createDataFrame([(k, text) for k in range(3)], "doc_id long, text string")
    whole, parts = (language_model.score_texts(docs, F.col("doc_id") > 0, part_bytes=size).select("score").first()[0]
                    for size in (language_model.PART_BYTES, language_model.SEGMENT))
    assert math.isclose(whole, parts, rel_tol=1e-9)
    assert whole > 60000 * math.log10(0.01)           # the pairs are known: each word follows another in about one of 20 cases


def test_pairs_seen_once_count(spark):
    text = words(6, 200)
    docs = spark.createDataFrame([(0, " ".join(text)), (1, " ".join(text)), (2, " ".join(text[::-1]))], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, F.col("doc_id") == 0).collect()}
    assert score[0] == score[1] > score[2] + 100


def test_mix_meets_targets(spark):
    rows = [(k, "x " * (k % 7), f"s{k % 5}" if k % 5 else None) for k in range(3000)] + [(None, "x y", "s1")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, plan = mixing.plan_mix(docs)
    plan = {r["source"]: r for r in plan.collect()}
    assert math.isclose(sum(r["target"] for r in plan.values()), 1.5 * sum(r["source_size"] for r in plan.values()))
    taken = Counter()
    for r in sized.collect():
        p = plan[r["source"]]
        taken[r["source"]] += r["size"] * (p["whole"] + (r["place"] < p["below"]))
    assert all(abs(taken[s] - p["target"]) <= 6 and p["target"] <= 2 * p["source_size"] for s, p in plan.items())
    assert mixing.draw_documents(docs.limit(0)).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_personal_data_spans(spark):
    odd = ["a@b.co_x@y.com", "é😀 a@b.com 10.0.0.1 999.1.1.1", None, "", "9" * 5000, "a@b" + ".c" * 5000, "1.2.3.4 " * 2000,
           "call +1 (017) 555-0113 now", "4111 1111 1111 1111 and 4111 1111 1111 1112"]
    valid = lambda kind, v: kind == "email" or (kind == "ip" and all(int(x) < 256 for x in v.split("."))) or (
        kind == "phone" and 8 <= len(re.sub("[^0-9]", "", v)) <= 15)
    rows = spark.createDataFrame(list(enumerate(odd)), "k int, text string").select(F.struct("k").alias("row"), "text")
    for r in personal_data.scan(rows).collect():
        text = odd[r["row"]["k"]] or ""
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert [tuple(s) for s in r["base"] if s["kind"] != "card"] == want
        assert [tuple(s) for s in r["base"] if s["kind"] == "card"] == ([("card", 0, 19)] if "1112" in text else [])


def test_redaction_learns_secrets(spark):
    token = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    rows = [(k, f'set token = "{token(k)}" for mail{k}@example.com' if k % 2 else f"the long-word-{'abcde' * 5} is no secret", 1)
            for k in range(400)]
    clean = personal_data.redact_documents(spark.createDataFrame(rows, "doc_id long, text string, n_chars int")).collect()
    for r in clean:
        assert r["text"] == ('set token = "<secret>" for <email>' if r["doc_id"] % 2 else rows[r["doc_id"]][1])


def test_rare_secrets_are_redacted_among_many_long_words(spark):
    # the tokens are made up for the test
    token = lambda k: hashlib.sha1(str(k).encode()).hexdigest()
    rows = [(k, f'set token = "{token(k)}" here' if k % 1000 == 0 else f"the long-word-{'abcde' * (3 + k % 7)}{k} is no secret")
            for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = personal_data.redact_documents(docs, training_rows=200).where("doc_id % 1000 = 0").collect()
    assert [r["text"] for r in clean] == ['set token = "<secret>" here'] * 4


def test_announced_numbers_are_redacted(spark):
    # the numbers are made up for the test
    cases = [("phone: {}", "(555) 01{:02}-{:04}"), ("her ssn is {}", "900-{:02}-{:04}"), ("order {} was sent", "77{:02}-{:04}-1"),
             ("call on {}", "2021-{:02}-{:02}")]
    rows = [(k, cases[k % 4][0].format(cases[k % 4][1].format(k % 12 + 1, k % 28 + 1)) + " ok") for k in range(400)]
    clean = personal_data.redact_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r in clean:
        assert r["text"] == (cases[r["doc_id"] % 4][0].format("<number>") + " ok" if r["doc_id"] % 4 < 2 else rows[r["doc_id"]][1])


def test_benchmark_removal_does_not_depend_on_blocks(spark):
    text = words(8, 100)
    items = spark.createDataFrame([(0, " ".join(text[:30])), (1, " ".join(text[25:60])), (2, " ".join(text[80:95]))], "item_id int, text string")
    docs = spark.createDataFrame([(0, " ".join(text)), (1, " ".join(text[:40] + words(9, 100))), (2, None), (3, "clean")],
                                 "doc_id int, text string")
    whole, blocks = (sorted(map(tuple, decontamination.remove_benchmark(docs, items, block_words=n).collect()))
                     for n in (1000, 30))
    assert whole == blocks and [r[0] for r in whole] == [1, 2, 3] and len(whole[0][1].split()) == 100


def test_neighbours_match_brute_force(spark):
    points = np.random.default_rng(5).normal(size=(600, 8)).round(1)
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    rows += [(700, None), (800, [0.0] * 8), (900, [float("nan")] * 8), (1000, [None] * 8), (1100, [1.0]), (None, [1.0] * 8)]
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = points.astype(np.float32).astype(float)
    for q in range(0, 600, 100):
        apart = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        assert found.pop(q) == [k for k in np.lexsort((np.arange(600), apart)) if k != q][:10]
    assert not found


def test_url_rules(spark):
    rules = spark.createDataFrame([("net/", "block"), ("b.net/x/", "allow"), ("b.net/x/", "block"), (None, "allow"), ("/", "block")],
                                  "rule string, verdict string")
    cases = {"http://a.NET/q?x": "net/", "http://net/": "net/", "http://xnet/": None, "http://c.b.net/x/1": "b.net/x/",
             "http://a.net": None, "no url": None, None: None, "": None}
    rows = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(cases)] * 2, "page_id long, url string, host string")
    got = urls.judge_urls(rows, rules).collect()
    assert len(got) == 2 * len(cases)
    assert all(r["rule"] == list(cases.values())[r["page_id"]] for r in got)
    assert all(r["verdict"] == ("block" if r["rule"] else "allow") for r in got)


def test_main_text():
    page = """<html><head><title>t</title><script>"</p>"</script></head><body><header><a href=/>Home</a></header>
    <div class="cookie-notice">We use cookies</div><main><h1>Head &amp; tail</h1><p>First   <b>bold</b> line<br>goes on
    <p>1 < 2 &eacute;</p><div class="ad">Buy</div><ul><li>point</ul></main><aside><p>Related</p></aside>
    <section id="comments"><p>First!</p></section><form>Sign up</form><footer>(c)</footer>"""
    assert page_text.main_text(page) == "Head & tail\nFirst bold line goes on\n1 < 2 é\npoint"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<!-- x") == ""


def test_minimum_cut_smooths_weak_labels():
    assert page_text.minimum_cut([3, 0, 3], [0, 0.5, 0], [(0, 1, 1.0), (1, 2, 1.0)]) == [True, True, True]
    assert page_text.minimum_cut([3, 0, 3], [0, 5, 0], [(0, 1, 1.0), (1, 2, 1.0)]) == [True, False, True]


def test_language_keeps_known_texts(spark):
    lines = {"en": "the house and the garden with this that", "de": "das haus und der garten mit dieser die"}
    rows = [(k, lines[c] + f" {k}", c, "s", 1) for k in range(60) for c in lines] + [(900, None, "en", "s", 1), (901, "12 %", "de", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, language int")
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and sorted(r[0] for r in kept.collect()) == sorted(r[0] for r in rows[:120])
    assert language_id.keep_identified(docs, accepted=["de"]).select("lang").distinct().collect() == [("de",)]


def test_texts_in_unknown_languages_go(spark):
    lines = {"en": "the house and the garden with this that we have seen there", "de": "das haus und der garten mit dieser die wir dort sahen"}
    rows = [(k, " ".join(np.random.default_rng(k).permutation(lines[c].split())), c) for k in range(200) for c in lines]
    other = [(900, "wszyscy ludzie rodzą się wolni i równi pod względem swej godności", None), (901, "все люди рождаются свободными", "en"),
             (902, lines["en"] + " " + lines["de"], None)]
    docs = spark.createDataFrame(rows + other, "doc_id long, text string, lang string").withColumn("source", F.lit("s"))
    kept = {r["doc_id"] for r in language_id.keep_identified(docs).collect()}
    assert kept == {*range(200), 902}


def test_licences_are_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "x = 1"), ("a/b/d.py", "# SPDX\n# Licensed under CC BY-NC 4.0."),
            ("e.py", None), (None, ""), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/x.py", "")]
    got = {r["path"]: (r["license"], r["inherited_from"]) for r in
           licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/c.py": ("Apache-2.0", "a/b"), "a/b/d.py": ("CC-BY-NC-4.0", None), "e.py": (None, None),
                   None: (None, None), "a/b/COPYING": ("Apache-2.0", None), "a/x.py": ("MIT", "a")}
