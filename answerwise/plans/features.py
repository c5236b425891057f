"""Feature jobs: encoder states, their lookups, the six-feature matrix, prior features.

Every job here takes DataFrames and returns a DataFrame; the functions ending
in ``_job`` read a folder of input tables instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.functions.columns import (
    LABEL, is_labelled, is_question_row, labelled_value, mean_or_default, count_or_default)
from answerwise.operators import encoders
from answerwise.operators.encoders import EncoderSpec, QUESTION, TAG_GROUP, USER
from answerwise.operators.running import running_totals
from answerwise.operators.skew import KeyedLookup, balanced_left_join, prepare_lookup
from answerwise.sources import catalogue, folds, tables
from answerwise.sources.interactions import question_events

FEATURE_COLUMNS = ["user_count", "user_mean", "question_count", "question_mean",
                   "question_tag_count", "question_tag_mean"]


# --- encoder states --------------------------------------------------------------

def user_stats(rows: DataFrame) -> DataFrame:
    return encoders.fit_state(rows, USER)


def question_stats(rows: DataFrame) -> DataFrame:
    return encoders.fit_state(rows, QUESTION)


def attach_tag_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Give each row the tag_group of its content_id (null when the question has none)."""
    return rows.join(groups.select("content_id", "tag_group"), on="content_id", how="left")


def tag_group_stats(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Tag-group state, weighted by interaction: a question answered often weighs more.

    Computed as the roll-up of the question state through the catalogue.
    """
    return _as_state(tag_group_sums(question_sums(rows), groups), ["tag_group"], TAG_GROUP)


def question_sums(rows: DataFrame) -> DataFrame:
    """(content_id, n, s): labelled question rows and the sum of their labels per question."""
    return (rows.where(is_question_row() & F.col("content_id").isNotNull())
            .groupBy("content_id")
            .agg(F.count(F.when(is_labelled(), F.lit(1))).alias("n"),
                 F.sum(F.when(is_labelled(), F.col(LABEL))).cast("bigint").alias("s")))


def content_tag_state(groups: DataFrame, tag_state: DataFrame) -> DataFrame:
    """content_id -> (tag_group, tag count, tag mean): the two small tables joined first,
    so the large table needs one join on content_id instead of two hops."""
    return groups.select("content_id", "tag_group").join(tag_state, on="tag_group", how="left")


# --- lookups ---------------------------------------------------------------------

def user_features(apply_rows: DataFrame, fit_rows: DataFrame) -> DataFrame:
    return encoders.apply_state(apply_rows, user_stats(fit_rows), USER)


def question_features(apply_rows: DataFrame, fit_rows: DataFrame) -> DataFrame:
    return encoders.apply_state(apply_rows, question_stats(fit_rows), QUESTION)


def tag_group_lookup(fit_rows: DataFrame, groups: DataFrame) -> KeyedLookup:
    """content_id -> (tag_group, tag count, tag rate), committed and ready to join.

    Weighted by each question's own fitted attempts, so the questions the fit
    found hot are salted in the join.
    """
    sums = question_sums(fit_rows)
    weights = sums.select("content_id", F.col("n").alias("_w"))
    state = (content_tag_state(groups, _as_state(tag_group_sums(sums, groups), ["tag_group"], TAG_GROUP))
             .join(weights, on="content_id", how="left")
             .withColumn("_w", F.coalesce(F.col("_w"), F.lit(0))))
    return prepare_lookup(state, ["content_id"], "_w")


def with_tag_group_features(apply_rows: DataFrame, lookup: KeyedLookup) -> DataFrame:
    joined = lookup.join(apply_rows).drop("_w")
    return (joined.withColumn(TAG_GROUP.count_col, count_or_default(TAG_GROUP.count_col))
            .withColumn(TAG_GROUP.mean_col, mean_or_default(TAG_GROUP.mean_col)))


def tag_group_features(apply_rows: DataFrame, fit_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Tag-group count and rate for every apply row, looked up through its content_id."""
    joined = tag_group_lookup(fit_rows, groups).join(apply_rows).drop("_w")
    return (joined.withColumn(TAG_GROUP.count_col, count_or_default(TAG_GROUP.count_col))
            .withColumn(TAG_GROUP.mean_col, mean_or_default(TAG_GROUP.mean_col)))


def keyed_target_features(apply_rows: DataFrame, fit_rows: DataFrame, keys: list[str]) -> DataFrame:
    spec = EncoderSpec(tuple(keys), "key_count", "key_mean")
    return encoders.apply_state(apply_rows, encoders.fit_state(fit_rows, spec), spec)


def user_and_question_sums(fit_rows: DataFrame, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """(user_id, n, s) and (content_id, n, s) from ONE aggregation over the fit rows.

    ``n`` counts labelled question rows and ``s`` sums their labels.  Both
    keys are grouping sets of one aggregate, so the rows are read and
    shuffled once for both encoders (the two results share that exchange).
    """
    q = fit_rows.where(is_question_row(label)).select("user_id", "content_id", label)
    agg = (q.groupingSets([["user_id"], ["content_id"]], "user_id", "content_id")
           .agg(F.grouping_id().alias("_set"),
                F.count(F.when(is_labelled(label), F.lit(1))).alias("n"),
                F.sum(F.when(is_labelled(label), F.col(label))).cast("bigint").alias("s")))
    users = agg.where((F.col("_set") == 1) & F.col("user_id").isNotNull()).select("user_id", "n", "s")
    questions = (agg.where((F.col("_set") == 2) & F.col("content_id").isNotNull())
                 .select("content_id", "n", "s"))
    return users, questions


def _as_state(sums: DataFrame, keys: list[str], spec: EncoderSpec) -> DataFrame:
    return sums.select(*keys, F.col("n").cast("bigint").alias(spec.count_col),
                       F.try_divide(F.col("s").cast("double"), F.col("n")).alias(spec.mean_col))


def tag_group_sums(question_sums: DataFrame, groups: DataFrame) -> DataFrame:
    """(tag_group, n, s): question sums rolled up through the catalogue.

    The tag-group state is weighted by interaction, so it is exactly the sum
    of its questions' states; no second pass over the log is needed.
    """
    g = groups.select("content_id", "tag_group").where(F.col("tag_group").isNotNull())
    return (question_sums.join(g, on="content_id")
            .groupBy("tag_group").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))


def encoder_states(fit_rows: DataFrame, groups: DataFrame, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """The three fitted encoders as two lookup tables: by user_id, and by content_id
    (question pair and the question's tag-group pair, joined up front)."""
    users, questions = user_and_question_sums(fit_rows, label)
    tags = _as_state(tag_group_sums(questions, groups), ["tag_group"], TAG_GROUP)
    per_tag_content = (groups.select("content_id", "tag_group").join(tags, on="tag_group")
                       .drop("tag_group"))
    per_content = (_as_state(questions, ["content_id"], QUESTION)
                   .join(per_tag_content, on="content_id", how="full"))
    return _as_state(users, ["user_id"], USER), per_content


def feature_lookups(fit_rows: DataFrame, groups: DataFrame, label: str = LABEL) -> tuple[KeyedLookup, KeyedLookup]:
    """The fitted encoders, committed once and ready to join: by user_id, and by content_id."""
    return prepare_lookups(*encoder_states(fit_rows, groups, label))


def prepare_lookups(users: DataFrame, per_content: DataFrame) -> tuple[KeyedLookup, KeyedLookup]:
    """Lookups from the user state and from the question and tag-group pairs of every content_id."""
    weight = F.coalesce(F.col(QUESTION.count_col), F.lit(0))     # the rows a question itself brings to the join
    return (prepare_lookup(users, ["user_id"], USER.count_col),
            prepare_lookup(per_content.withColumn("_w", weight), ["content_id"], "_w"))


def apply_features(apply_rows: DataFrame, lookups: tuple[KeyedLookup, KeyedLookup]) -> DataFrame:
    by_user, by_content = lookups
    out = by_content.join(by_user.join(apply_rows)).drop("_w")
    for c in FEATURE_COLUMNS:
        out = out.withColumn(c, count_or_default(c) if c.endswith("_count") else mean_or_default(c))
    return out


def feature_union(apply_rows: DataFrame, fit_rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The six features for every apply row, all encoders fitted on ``fit_rows``.

    The large table is joined twice in total (user_id, content_id), each join
    salting the keys the fit found hot; null or unseen keys get the
    cold-start pair.
    """
    return apply_features(apply_rows, feature_lookups(fit_rows, groups))


def attach_questions(rows: DataFrame, clean_catalogue: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Catalogue columns on every row; rows whose question is not catalogued keep nulls.

    Rows of hot questions are spread over many tasks; ``counted`` as in ``balanced_left_join``.
    """
    cat = clean_catalogue.select("content_id", "bundle_id", "section", "tags")
    return balanced_left_join(rows, cat, ["content_id"], counted=counted)


def uncatalogued_content(rows: DataFrame, clean_catalogue: DataFrame) -> DataFrame:
    """Question content ids with no usable catalogue entry, with attempts and distinct users.

    Attempts are summed per question before the catalogue is consulted, so no row of a hot question
    travels to the join.
    """
    per_user = rows.groupBy("content_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_question = per_user.groupBy("content_id").agg(F.sum("_n").alias("attempts"), F.count("user_id").alias("users"))
    return per_question.join(clean_catalogue.select("content_id"), on="content_id", how="left_anti")


def prior_features(rows: DataFrame, key: str, order: tuple[str, ...] = ("ts", "row_id"),
                   label: str = LABEL) -> DataFrame:
    """Leak-free encoder: attempts and success rate from strictly earlier rows of the same key.

    ``rows`` are distinct question rows.  Rows with a null key get (0, 0.5).
    Running sums use the skew-safe slicing of ``running_totals``.
    """
    base = rows.select("row_id", key, *[c for c in order if c != "row_id"], label)
    keyed = base.where(F.col(key).isNotNull()).select(
        "*", F.when(is_labelled(label), F.lit(1)).otherwise(F.lit(0)).alias("_n"),
        F.coalesce(labelled_value(label), F.lit(0.0)).alias("_s"))
    ran = running_totals(keyed, [key], list(order), ["_n", "_s"])
    keyed_out = ran.select(
        "row_id", key, F.col("_n_before").cast("bigint").alias("prior_count"),
        F.coalesce(F.try_divide(F.col("_s_before"), F.col("_n_before")), F.lit(0.5)).alias("prior_mean"))
    nulls = base.where(F.col(key).isNull()).select(
        "row_id", key, F.lit(0).cast("bigint").alias("prior_count"), F.lit(0.5).alias("prior_mean"))
    return keyed_out.unionByName(nulls)


def approx_users_per_question(rows: DataFrame, rsd: float = 0.01, task_rows: int = 200_000) -> DataFrame:
    """Estimated distinct learners per question (HyperLogLog++, relative error ~``rsd``).

    A sketch takes about 12 KB, far more than the few ids that most questions bring to a task, so the ids
    are shuffled and not the sketches.  Tasks grow in number with the rows, so each holds few sketches.
    """
    attempts = rows.where(is_question_row()).select("content_id", "user_id")
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(parallelism, math.ceil(rows.count() / task_rows))
    return (attempts.repartition(tasks, "content_id").groupBy("content_id")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users")))


# --- jobs over a folder of tables ------------------------------------------------

def _question_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_events(tables.interactions(spark, tables_dir))


def fold_split_rows(spark: SparkSession, tables_dir: str, fold: int, split: str) -> DataFrame:
    """Distinct question rows of one fold's split, read straight from the log with
    the window bounds pushed down to the Parquet scan."""
    window = folds.fold_window(folds.windows_for(spark, tables_dir), fold)
    log = tables.interactions(spark, tables_dir)
    return question_events(log.where(window.split_filter(split)))


def user_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats(_question_rows(spark, tables_dir))


def question_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_stats(_question_rows(spark, tables_dir))


def user_features_job(spark: SparkSession, tables_dir: str, fold: int = 1) -> DataFrame:
    train = fold_split_rows(spark, tables_dir, fold, folds.TRAIN)
    valid = fold_split_rows(spark, tables_dir, fold, folds.VALID)
    return user_features(valid, train).select("row_id", "user_id", "user_count", "user_mean")


def question_features_job(spark: SparkSession, tables_dir: str, fold: int = 1) -> DataFrame:
    train = fold_split_rows(spark, tables_dir, fold, folds.TRAIN)
    valid = fold_split_rows(spark, tables_dir, fold, folds.VALID)
    return (question_features(valid, train)
            .select("row_id", "content_id", "question_count", "question_mean"))


def keyed_target_features_job(spark: SparkSession, tables_dir: str, fold: int = 1,
                              keys: tuple[str, ...] = ("user_id", "content_id")) -> DataFrame:
    train = fold_split_rows(spark, tables_dir, fold, folds.TRAIN)
    valid = fold_split_rows(spark, tables_dir, fold, folds.VALID)
    return keyed_target_features(valid, train, list(keys)).select("row_id", "key_count", "key_mean")


def attach_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = tables.interactions(spark, tables_dir)
    rows = question_events(log, ["row_id", "content_id", LABEL])
    return (attach_questions(rows, catalogue.catalogue(spark, tables_dir), counted=log.where(is_question_row()))
            .select("row_id", "content_id", LABEL, "bundle_id", "section", "tags"))


def uncatalogued_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = question_events(tables.interactions(spark, tables_dir), ["row_id", "content_id", "user_id"])
    return uncatalogued_content(rows, catalogue.catalogue(spark, tables_dir))


def prior_user_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prior_features(_question_rows(spark, tables_dir), "user_id")


def prior_question_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prior_features(_question_rows(spark, tables_dir), "content_id")


def approx_users_per_question_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = tables.interactions(spark, tables_dir).select("content_id", "user_id", LABEL)
    return approx_users_per_question(rows)
