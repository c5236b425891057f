"""TF-IDF encoding of question tags and per-term standardisation.

Weights are kept in long form ``(content_id, term, weight)``: terms are compared
by text, never by vector position, and only non-zero weights are stored.
``idf = ln((1 + N) / (1 + df)) + 1`` over all N catalogue questions (questions
without tokens count in N and become zero vectors); a question's weights are
raw term count times idf, divided by their Euclidean norm.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from answerwise.functions.text import TOKEN_PATTERN, tokens

MAX_VOCABULARY = 1 << 18   # vocabulary terms become vector dimensions and model parameters


class EmptyVocabularyError(ValueError):
    """No catalogue question has a single usable tag token."""


def tag_tokens(catalogue: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    return catalogue.select("content_id", tokens("tags", pattern).alias("tokens"))


def tag_idf(token_table: DataFrame) -> DataFrame:
    """Vocabulary with document frequency and smoothed idf; raises on an empty vocabulary."""
    n = token_table.count()
    terms = token_table.select("content_id", F.explode(F.array_distinct("tokens")).alias("term"))
    idf = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
           .select("term", "df", (F.log((F.lit(1.0 + n)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
                   .alias("idf")))
    if idf.limit(1).count() == 0:
        raise EmptyVocabularyError("no catalogue question has a tag token of two or more characters")
    return idf


def tag_tfidf(token_table: DataFrame, idf: DataFrame) -> DataFrame:
    """Long-form L2-normalised TF-IDF weights, one row per (question, term)."""
    tf = (token_table.select("content_id", F.explode("tokens").alias("term"))
          .groupBy("content_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    raw = tf.join(idf.select("term", "idf"), on="term").select(
        "content_id", "term", (F.col("tf") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("content_id")))
    return raw.select("content_id", "term", (F.col("raw") / norm).alias("weight"))


def term_moments(weights: DataFrame, n_questions: int) -> DataFrame:
    """Per term: mean and population deviation over all N questions, absent terms being 0."""
    n = float(n_questions)
    agg = weights.groupBy("term").agg(F.sum("weight").alias("s"),
                                      F.sum(F.col("weight") * F.col("weight")).alias("ss"))
    mean = F.col("s") / F.lit(n)
    var = F.greatest(F.col("ss") / F.lit(n) - mean * mean, F.lit(0.0))
    return agg.select("term", mean.alias("mean"), F.sqrt(var).alias("deviation"))


def scaled_sparse(weights: DataFrame, moments: DataFrame) -> DataFrame:
    """Weights divided by their term's deviation, without centring.

    Centring moves every question by the same vector, so distances, k-means
    assignments and inertia are unchanged, and the table stays sparse.
    Terms with zero deviation scale to 0.
    """
    m = moments.select("term", "deviation")
    return (weights.join(m, on="term")
            .select("content_id", "term",
                    F.coalesce(F.try_divide(F.col("weight"), F.col("deviation")), F.lit(0.0))
                    .alias("scaled")))


def standard_scale_dense(catalogue_ids: DataFrame, weights: DataFrame, moments: DataFrame) -> DataFrame:
    """The full standardised matrix: one row per (question, vocabulary term), zeros included.

    The result is questions x vocabulary by definition, so every question meets every term.  A
    question brings its own weights along as a map, so the grid itself is never shuffled.  The
    vocabulary is broadcast up to ``MAX_VOCABULARY`` terms and paired by Spark's own choice beyond.
    The clustering path never builds this table and uses ``scaled_sparse`` instead.
    """
    vocab = moments.select("term", "mean", "deviation").persist()
    if vocab.count() <= MAX_VOCABULARY:
        vocab = F.broadcast(vocab)
    own = weights.groupBy("content_id").agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("_own"))
    grid = catalogue_ids.select("content_id").join(own, on="content_id", how="left").crossJoin(vocab)
    w = F.coalesce(F.try_element_at("_own", "term"), F.lit(0.0))
    scaled = F.when(F.col("deviation") > 0, (w - F.col("mean")) / F.col("deviation")).otherwise(F.lit(0.0))
    return grid.select("content_id", "term", scaled.alias("scaled"))


def vocabulary_table(idf: DataFrame, moments: DataFrame) -> list[tuple[str, float, float]]:
    """(term, idf, deviation) for every term: the model's dimensions, read to the driver."""
    rows = (idf.join(moments.select("term", "deviation"), on="term")
            .orderBy("term").limit(MAX_VOCABULARY + 1).collect())
    if len(rows) > MAX_VOCABULARY:
        raise ValueError(f"tag vocabulary exceeds {MAX_VOCABULARY} terms")
    return [(r["term"], float(r["idf"]), float(r["deviation"])) for r in rows]


def tag_vectors(token_table: DataFrame, vocab: list[tuple[str, float, float]]) -> DataFrame:
    """Sparse MLlib vectors: ``tfidf`` (unit length) and ``scaled`` (divided by term deviation).

    Built from MLlib stages (count vectoriser, element-wise idf, L2 normaliser,
    element-wise 1/deviation), all on the JVM; zero vectors stay zero.
    """
    cv = CountVectorizer(inputCol="tokens", outputCol="_tf", minDF=1.0, minTF=1.0,
                         vocabSize=MAX_VOCABULARY)
    cv_model = cv.fit(token_table)
    by_term = {t: (i, d) for t, i, d in vocab}
    order = cv_model.vocabulary
    idf_vec = Vectors.dense([by_term[t][0] for t in order])
    inv_dev = Vectors.dense([(1.0 / by_term[t][1]) if by_term[t][1] > 0 else 0.0 for t in order])
    out = cv_model.transform(token_table)
    out = ElementwiseProduct(scalingVec=idf_vec, inputCol="_tf", outputCol="_raw").transform(out)
    out = Normalizer(p=2.0, inputCol="_raw", outputCol="tfidf").transform(out)
    out = ElementwiseProduct(scalingVec=inv_dev, inputCol="tfidf", outputCol="scaled").transform(out)
    return out.select("content_id", "tfidf", "scaled")
