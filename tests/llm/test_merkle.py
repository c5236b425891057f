"""Merkle manifests against trees built level by level in plain Python."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerwise.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and, per leaf, its siblings from below."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            path += [nodes[k ^ 1]] if k ^ 1 < len(nodes) else []
        at = [k // 2 for k in at]
        nodes = [sha(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    subtrees = [tree([leaf(r) for r in g]) for g in groups]
    root, upper = tree([s[0] for s in subtrees])
    return sorted((str(r[0]), leaf(r), sub, root, sha(*path, *above)) for g, (sub, paths), above in zip(groups, subtrees, upper)
                  for r, path in zip(g, paths))


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_manifest_matches_a_tree_built_level_by_level(spark, bits):
    # made-up rows with one large group, nulls, repeated rows and repeated ids
    rows = [(k, "en" if k % 3 else ("fr" if k % 2 else "é"), f"text {k}", k) for k in range(45)]
    rows += [(100, None, None, None), (None, "en", "", 2**63 - 1), (7, "en", "other", 1), rows[8], rows[8], (5, "", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, n_chars long").withColumn("tree", F.lit("clash"))
    more = F.when(F.col("doc_id") % 7 == 0, F.col("n_chars").cast("decimal(20,0)") + 1).otherwise(F.col("n_chars"))
    out = merkle.audit(docs.repartition(5), ["doc_id", "lang", "text", "n_chars"], {"n_chars": more}, bits=bits)
    got = out.withColumn("proof", merkle.proof_digest(F.col("steps"))).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got) == expected(rows)
    assert {r["doc_id"] for r in got if not r["verified"]} == {0, 7, 14, 21, 28, 35, 42}
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, text string")
    row, = merkle.audit(docs, ["text"]).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == sha("1:x") and row["verified"] and not row["steps"]
    assert merkle.audit(docs.limit(0), ["text"]).count() == 0


def test_positions_follow_the_order_of_completion():
    for leaves in (1, 2, 3, 5, 8, 11, 64, 100):
        height = (leaves - 1).bit_length()
        digests = [sha(str(k)).encode() for k in range(leaves)]
        log = merkle.postorder_log(digests, height)
        assert len(log) == len(set(log)) or leaves == 1
        for level in range(height + 1):
            at = merkle.log_position(level, np.arange(len(digests)), leaves)
            assert [log[k] for k in at] == digests
            digests = [hashlib.sha256(b"".join(digests[k:k + 2])).hexdigest().encode() for k in range(0, len(digests), 2)]
