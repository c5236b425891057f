import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from answerwise.plans import tag_groups
from conftest import data_dir


def _points(spark, xs, labels):
    rows = [(i, [float(v) for v in np.atleast_1d(x)], [int(c) for c in np.atleast_1d(lab)])
            for i, (x, lab) in enumerate(zip(xs, labels))]
    return spark.createDataFrame(rows, "content_id long, x array<double>, labels array<int>")


def brute_silhouette(x, lab):
    x = np.asarray(x, dtype=float).reshape(len(lab), -1)
    lab = np.asarray(lab)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(lab)):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def test_small_catalogue_is_clustered_in_one_task(spark):
    cat = spark.range(0, 100, 1, 8).selectExpr("id as content_id", "concat('t', id % 5, ' u', id % 3) as tags")
    enc = tag_groups.encode_tags(cat)
    assert enc.vectors.rdd.getNumPartitions() == 1 and enc.vectors.count() == 100
    enc.release()


def test_tag_grouping_job(spark, fresh_workspace):
    d = data_dir("sf0.001")
    groups = tag_groups.question_tag_groups(spark, d)
    cat_n = tag_groups.encoding_for(spark, d).n_questions
    assert groups.count() == cat_n
    assert groups.select(F.max("tag_group")).first()[0] < 14
    again = tag_groups.question_tag_groups(spark, d)
    assert sorted(groups.collect()) == sorted(again.collect())


def test_tag_grouping_with_all_questions_as_anchors_matches_exact(spark, fresh_workspace):
    d = data_dir("sf0.001")
    exact = sorted(tag_groups.question_tag_groups(spark, d).collect())
    sampled = sorted(tag_groups.question_tag_groups(spark, d, anchors=10_000).collect())
    assert exact == sampled
