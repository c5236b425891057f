"""Tag grouping: encode catalogue tags, cluster for every candidate k, keep the best.

The encoding (tokens, idf, TF-IDF weights, per-term moments, vectors) is
computed once per catalogue and shared by every k.  Clustering runs on the
standardised vectors; silhouettes are judged on the unscaled TF-IDF vectors.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.operators import clustering, silhouette, tfidf
from answerwise.sources import catalogue, store, tables

K_OPTIONS = tuple(range(2, 15))
SEED = 7
VECTORS_PER_TASK = 10_000  # k-means passes over the vectors hundreds of times, so tiny tasks would cost more than they do


@dataclass
class TagEncoding:
    """Everything derived from the catalogue's tags, computed once."""
    catalogue: DataFrame        # clean catalogue
    tokens: DataFrame           # (content_id, tokens)
    idf: DataFrame              # (term, df, idf)
    weights: DataFrame          # (content_id, term, weight), non-zero only
    moments: DataFrame          # (term, mean, deviation)
    vectors: DataFrame          # (content_id, tfidf, scaled) MLlib vectors
    n_questions: int

    def scaled_long(self) -> DataFrame:
        return tfidf.scaled_sparse(self.weights, self.moments).withColumnRenamed("scaled", "value")

    def unscaled_points(self) -> DataFrame:
        return self.vectors.select("content_id", vector_to_array("tfidf").alias("x"))

    def release(self) -> None:
        """Drop the cached tables once every result derived from them is stored."""
        for df in (self.vectors, self.moments, self.weights, self.idf, self.tokens, self.catalogue):
            df.unpersist()


def encode_tags(clean_catalogue: DataFrame) -> TagEncoding:
    cat = clean_catalogue.persist()
    toks = tfidf.tag_tokens(cat).persist()
    n = toks.count()
    idf = tfidf.tag_idf(toks).persist()
    weights = tfidf.tag_tfidf(toks, idf).persist()
    moments = tfidf.term_moments(weights, n).persist()
    vocab = tfidf.vocabulary_table(idf, moments)
    vectors = tfidf.tag_vectors(toks, vocab).coalesce(math.ceil(max(n, 1) / VECTORS_PER_TASK)).persist()
    return TagEncoding(cat, toks, idf, weights, moments, vectors, n)


def labels_to_points(points: DataFrame, labels: DataFrame, ks: list[int]) -> DataFrame:
    """Attach ``labels`` (k, content_id, cluster) to points as one array ordered like ``ks``."""
    pos = {k: i for i, k in enumerate(ks)}
    idx = F.create_map(*[v for k in ks for v in (F.lit(k), F.lit(pos[k]))])
    arr = (labels.select("content_id", idx[F.col("k")].alias("_i"), "cluster")
           .groupBy("content_id")
           .agg(F.sort_array(F.collect_list(F.struct("_i", "cluster"))).alias("_l"))
           .select("content_id", F.transform("_l", lambda s: s["cluster"]).alias("labels")))
    return points.join(arr, on="content_id")


def _ks_of(labels: DataFrame) -> list[int]:
    return sorted(int(r["k"]) for r in labels.select("k").distinct().collect())


def inertia_for_labels(enc: TagEncoding, labels: DataFrame) -> DataFrame:
    """(k, inertia) on the standardised vectors for each labelling in ``labels``."""
    lab = labels.select(F.col("k").alias("labelling"), "content_id", "cluster")
    return (clustering.inertia(enc.scaled_long(), lab)
            .select(F.col("labelling").cast("int").alias("k"), "inertia"))


def silhouettes_for_labels(enc: TagEncoding, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact per-question silhouettes and means, (k, ...), on the unscaled vectors."""
    ks = _ks_of(labels)
    pts = labels_to_points(enc.unscaled_points(), labels, ks)
    per_point, means = silhouette.exact_silhouettes(pts, len(ks))
    k_of = F.array(*[F.lit(k) for k in ks])
    return (per_point.select(F.get(k_of, F.col("labelling")).alias("k"), "content_id", "cluster", "a", "b", "s"),
            means.select(F.get(k_of, F.col("labelling")).alias("k"), "silhouette"))


def sampled_silhouettes_for_labels(enc: TagEncoding, labels: DataFrame, n_anchors: int = 20000,
                                   seed: int = 11) -> DataFrame:
    ks = _ks_of(labels)
    pts = labels_to_points(enc.unscaled_points(), labels, ks)
    means = silhouette.sampled_silhouette(pts, len(ks), n_anchors, seed)
    k_of = F.array(*[F.lit(k) for k in ks])
    return means.select(F.get(k_of, F.col("labelling")).alias("k"), "silhouette")


def best_k(silhouettes: DataFrame) -> DataFrame:
    """The k with the highest non-null silhouette, ties to the smallest k; empty if all null."""
    return (silhouettes.where(F.col("silhouette").isNotNull())
            .orderBy(F.desc("silhouette"), F.asc("k")).limit(1)
            .select(F.col("k").alias("best_k"), "silhouette"))


def sweep_labels(enc: TagEncoding, ks: tuple[int, ...] = K_OPTIONS, seed: int = SEED,
                 parallelism: int | None = None) -> DataFrame:
    """(k, content_id, cluster) for every candidate k, each a seeded k-means fit.

    The fits are independent, so they are submitted concurrently; each one is
    an ordinary distributed MLlib job over the shared, persisted vectors.
    """
    def one(k):
        assign = clustering.kmeans_assign(enc.vectors, k, seed=seed)
        return assign.select(F.lit(k).alias("k"), "content_id", F.col("cluster").cast("int"))

    if parallelism is None:
        parallelism = min(len(ks), max(4, enc.vectors.sparkSession.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one, ks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def k_sweep(enc: TagEncoding, labels: DataFrame, anchors: int | None = None) -> DataFrame:
    """(k, clusters, inertia, silhouette) of the sweep's own labels.

    The silhouette is exact by default; with ``anchors`` it is estimated
    from that many sampled anchor questions, for catalogues whose exact
    (all-pairs) silhouette is too costly.
    """
    clusters = labels.groupBy("k").agg(F.count_distinct("cluster").cast("int").alias("clusters"))
    if anchors is None:
        _, sil = silhouettes_for_labels(enc, labels)
    else:
        sil = sampled_silhouettes_for_labels(enc, labels, anchors)
    return (clusters.join(inertia_for_labels(enc, labels), on="k")
            .join(sil, on="k").select(F.col("k").cast("int"), "clusters", "inertia", "silhouette"))


# --- jobs over a folder ----------------------------------------------------------

def encoding_for(spark: SparkSession, tables_dir: str) -> TagEncoding:
    return encode_tags(catalogue.catalogue(spark, tables_dir))


def tag_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.tag_tokens(catalogue.catalogue(spark, tables_dir))


def tag_idf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.tag_idf(tag_tokens_job(spark, tables_dir))


def tag_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = tag_tokens_job(spark, tables_dir)
    return tfidf.tag_tfidf(toks, tfidf.tag_idf(toks))


def standard_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = tag_tokens_job(spark, tables_dir).persist()
    n = toks.count()
    weights = tfidf.tag_tfidf(toks, tfidf.tag_idf(toks))
    return tfidf.standard_scale_dense(toks, weights, tfidf.term_moments(weights, n))


def kmeans_assign_job(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    enc = encoding_for(spark, tables_dir)
    return clustering.kmeans_assign(enc.vectors, k, seed=SEED).select(
        "content_id", F.col("cluster").cast("int"))


def _sweep_base(spark: SparkSession, raw_questions: DataFrame, seed: int) -> str:
    return f"{store.workspace(spark)}/tag_groups/{store.digest(store.files_version(spark, raw_questions), seed, K_OPTIONS)}"


def stored_sweep(spark: SparkSession, tables_dir: str, seed: int = SEED) -> tuple[TagEncoding, DataFrame, str]:
    """Encoding plus the sweep labels, stored once per catalogue version and seed."""
    raw = tables.questions(spark, tables_dir)
    base = _sweep_base(spark, raw, seed)
    enc = encoding_for(spark, tables_dir)
    labels = store.read_once(spark, f"{base}/labels", lambda: sweep_labels(enc, K_OPTIONS, seed))
    return enc, labels, base


def k_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc, labels, _ = stored_sweep(spark, tables_dir)
    return k_sweep(enc, labels)


def question_tag_groups(spark: SparkSession, tables_dir: str, seed: int = SEED,
                        anchors: int | None = None) -> DataFrame:
    """Catalogue with ``tag_group`` from the best-silhouette k; sweep and groups are stored."""
    enc, labels, base = stored_sweep(spark, tables_dir, seed)
    if anchors is not None:
        base = f"{base}/anchors={anchors}"
    sweep = store.read_once(spark, f"{base}/sweep", lambda: k_sweep(enc, labels, anchors))
    chosen = store.read_once(spark, f"{base}/chosen", lambda: best_k(sweep))
    groups_path = store.build_once(
        spark, f"{base}/groups",
        lambda: (labels.join(chosen.select(F.col("best_k").alias("k")), on="k")
                 .join(enc.catalogue.select("content_id", "tags"), on="content_id")
                 .select("content_id", "tags", F.col("cluster").cast("int").alias("tag_group"))))
    enc.release()
    return spark.read.parquet(groups_path)
