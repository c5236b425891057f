"""Jobs over the cross-validation folds: sizes, class weights, stored fold features."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerwise.functions.columns import COLD_START_COUNT, COLD_START_MEAN, LABEL, is_labelled, is_question_row
from answerwise.operators.encoders import QUESTION, TAG_GROUP, USER
from answerwise.operators.own_encoders import Encoder, attach, fit
from answerwise.operators.skew import KeyedLookup, prepare_lookup
from answerwise.plans.features import FEATURE_COLUMNS
from answerwise.sources import folds, store, tables
from answerwise.sources.interactions import distinct_events, question_events

C_VALUES = (100.0, 10.0, 1.0, 0.1, 0.01)     # inverse regularisation strengths searched


def _fold_rows(log: DataFrame, windows: DataFrame, cols: list[str]) -> DataFrame:
    needed = list(dict.fromkeys(["row_id", "ts", *cols]))
    return folds.assign_folds(distinct_events(log.select(*needed)), windows)


def fold_summary(log: DataFrame, windows: DataFrame) -> DataFrame:
    """Per fold and split: events, labelled, correct, users; cold-start users and questions.

    One pass: the distinct events are assigned to folds, and a single
    grouping-sets aggregate yields the (fold, split) sizes and per-(fold, user)
    and per-(fold, question) flags "labelled in train" / "labelled in valid";
    the flags are then counted per fold, a table no larger than the keys.
    """
    rows = _fold_rows(log, windows, ["user_id", "content_id", LABEL])
    lab = is_labelled()
    in_train = lab & (F.col("split") == folds.TRAIN)
    in_valid = lab & (F.col("split") == folds.VALID)
    agg = (rows.groupingSets([["fold", "split"], ["fold", "user_id"], ["fold", "content_id"]],
                             "fold", "split", "user_id", "content_id")
           .agg(F.grouping_id().alias("_set"),
                F.count(F.lit(1)).alias("events"),
                F.count(F.when(lab, F.lit(1))).alias("labelled"),
                F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("correct"),
                F.max(in_train.cast("int")).alias("_tr"),
                F.max(in_valid.cast("int")).alias("_va")))
    sizes = agg.where(F.col("_set") == 3).select("fold", "split", "events", "labelled", "correct")

    def per_fold(set_id: int, key: str, prefix: str) -> DataFrame:
        flags = agg.where((F.col("_set") == set_id) & F.col(key).isNotNull())
        return flags.groupBy("fold").agg(
            F.sum("_tr").alias(f"{prefix}_train"), F.sum("_va").alias(f"{prefix}_valid"),
            F.sum(((F.col("_va") == 1) & (F.col("_tr") == 0)).cast("int")).alias(f"{prefix}_new"))

    users = per_fold(5, "user_id", "u")
    questions = per_fold(6, "content_id", "q").select("fold", "q_new")
    out = sizes.join(users, on="fold", how="left").join(questions, on="fold", how="left")
    is_valid = F.col("split") == folds.VALID
    return out.select(
        F.col("fold").cast("int"), "split", "events", "labelled", "correct",
        F.coalesce(F.when(is_valid, F.col("u_valid")).otherwise(F.col("u_train")), F.lit(0))
        .cast("bigint").alias("users"),
        F.when(is_valid, F.coalesce(F.col("u_new"), F.lit(0))).cast("bigint").alias("new_users"),
        F.when(is_valid, F.coalesce(F.col("q_new"), F.lit(0))).cast("bigint").alias("new_questions"))


def class_counts(log: DataFrame, windows: DataFrame) -> DataFrame:
    """Labelled training rows per fold and label."""
    rows = _fold_rows(log, windows, [LABEL])
    return (rows.where((F.col("split") == folds.TRAIN) & is_labelled())
            .groupBy("fold", F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("rows")))


def balanced_class_weights(log: DataFrame, windows: DataFrame) -> DataFrame:
    """weight = n / (2 * rows of the label): each class carries half the total weight."""
    counts = class_counts(log, windows)
    n = F.sum("rows").over(Window.partitionBy("fold"))
    return counts.select(F.col("fold").cast("int"), F.col("label").cast("int"), "rows",
                         (n / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def logistic_reg_strength(log: DataFrame, windows: DataFrame,
                          c_values: tuple[float, ...] = C_VALUES) -> DataFrame:
    """MLlib regParam equal to each C: reg = 1 / (C * W), W the fold's total balanced weight."""
    weights = balanced_class_weights(log, windows)
    totals = weights.groupBy("fold").agg(F.sum(F.col("rows") * F.col("weight")).alias("total_weight"))
    per_c = totals.select("fold", "total_weight",
                          F.explode(F.array(*[F.lit(float(c)) for c in c_values])).alias("c"))
    return per_c.select("fold", "c", "total_weight",
                        (F.lit(1.0) / (F.col("c") * F.col("total_weight"))).alias("reg"))


def positive_class_weights(rows: DataFrame, positive_weight: float = 2.0) -> DataFrame:
    """Per-row weight counting each correct answer ``positive_weight`` times."""
    return (rows.where(is_labelled())
            .select("row_id", F.col(LABEL).alias("label"),
                    F.when(F.col(LABEL) == 1, F.lit(positive_weight)).otherwise(F.lit(1.0))
                    .alias("weight")))


# --- stored fold features --------------------------------------------------------

PAIRS = {"user": USER, "question": QUESTION, "tag_group": TAG_GROUP}     # a fold has two sums for each


def _sums(name: str, fold: int) -> tuple[str, str]:
    """Columns of a fold's labelled training attempts and right answers per user, question or tag group."""
    return f"{name}_n_{fold}", f"{name}_s_{fold}"


def every_folds_lookups(answers: DataFrame, groups: DataFrame, windows: list[folds.FoldWindow],
                        target: str = LABEL) -> tuple[KeyedLookup, KeyedLookup]:
    """The encoders of all folds, committed and ready to join: by user_id, and by content_id.

    A key has one row with its sums for every fold, so the answers are read and joined once and not once per
    fold, although most of them lie in the training windows of several folds.
    """
    def fitted(key: str, name: str) -> DataFrame:
        sums = []
        for window in windows:
            in_fit = is_labelled(target) & window.train_filter()
            n, s = _sums(name, window.fold)
            sums += [F.count(F.when(in_fit, F.lit(1))).alias(n), F.sum(F.when(in_fit, F.col(target))).cast("bigint").alias(s)]
        return answers.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_w"), *sums)

    questions = fitted("content_id", "question")
    tagged = groups.where(F.col("tag_group").isNotNull())
    tags = questions.join(tagged, on="content_id").groupBy("tag_group").agg(
        *[F.sum(of_question).alias(of_tag) for window in windows
          for of_question, of_tag in zip(_sums("question", window.fold), _sums("tag_group", window.fold))])
    per_content = questions.join(tagged.join(tags, on="tag_group").drop("tag_group"), on="content_id", how="full")
    return (prepare_lookup(fitted("user_id", "user"), ["user_id"], "_w"),
            prepare_lookup(per_content.withColumn("_w", F.coalesce("_w", F.lit(0))), ["content_id"], "_w"))


def _fold_feature_columns(fold: int) -> list[Column]:
    """The six features from a fold's sums; keys without training attempts get the cold-start pair."""
    out = []
    for name, spec in PAIRS.items():
        n, s = _sums(name, fold)
        mean = F.try_divide(F.col(s).cast("double"), F.col(n))
        out += [F.coalesce(n, F.lit(COLD_START_COUNT)).cast("bigint").alias(spec.count_col),
                F.coalesce(mean, F.lit(COLD_START_MEAN)).alias(spec.mean_col)]
    return out


def fold_feature_tables(spark: SparkSession, log: DataFrame, windows: DataFrame,
                        groups: DataFrame, settings: dict | None = None,
                        parallelism: int = 4, target: str = LABEL,
                        own: tuple[Encoder, ...] = (), fold: int | None = None) -> dict[tuple[int, str], str]:
    """Compute (or reuse) one stored feature table per fold and split, of all folds or of ``fold`` alone.

    Tables are keyed on the log and window file versions, the tag-group
    content and the encoder settings, so two folds of equal size never share
    a table and a new tag grouping never reuses old features.  A table is
    reused only once its write committed; after a stop only missing tables
    are computed.  Training features are in-sample (the fit table is the
    train split itself); validation features use training labels only.
    ``target`` names the 0/1 column to predict; -1 in it marks rows to leave out.
    ``own`` encoders, fitted on the same rows, add their features beside the built-in six.
    """
    settings = settings or {"encoders": ["user_id", "content_id", "tag_group"], "defaults": [0, 0.5]}
    if target != LABEL:
        settings = settings | {"target": target}
    if own:
        settings = settings | {"own": [repr(encoder) for encoder in own]}
    groups = groups.select("content_id", "tag_group")
    source = store.digest(store.files_version(spark, log), store.files_version(spark, windows))
    base = f"{store.workspace(spark)}/fold_features/{store.digest(source, store.content_version(groups), settings)}"
    chosen = folds.read_windows(windows)
    if fold is not None:
        chosen = [folds.fold_window(chosen, fold)]
    targets = {(w.fold, split): f"{base}/fold={w.fold}/split={split}" for w in chosen for split in (folds.TRAIN, folds.VALID)}
    paths = {key: store.completed_attempt(spark, path) for key, path in targets.items()}
    missing = [w for w in chosen if not (paths[w.fold, folds.TRAIN] and paths[w.fold, folds.VALID])]
    if not missing:
        return paths

    of_own = [c for encoder in own for c in (*encoder.keys, *encoder.inputs)]
    inputs = list(dict.fromkeys(["row_id", "ts", "user_id", "content_id", target, *of_own]))
    stored_for = f"{base}/answers/folds={'-'.join(str(w.fold) for w in missing)}"
    in_folds = reduce(Column.__or__, [w.span_filter() for w in missing])
    answers = store.read_once(spark, f"{stored_for}/distinct", lambda: distinct_events(
        log.select(*inputs).where(in_folds & is_question_row(target))))

    def with_sums() -> DataFrame:
        by_user, by_content = every_folds_lookups(answers, groups, missing, target)
        joined = by_content.join(by_user.join(answers).drop("_w")).drop("_w")
        return joined if own else joined.drop("user_id", "content_id")

    summed = store.read_once(spark, f"{stored_for}/summed", with_sums)

    def build(window: folds.FoldWindow, split: str) -> DataFrame:
        table = summed.where(window.split_filter(split))
        table = table.select(*[c for c in inputs if c in table.columns], *_fold_feature_columns(window.fold))
        for encoder in own:
            table = attach(table, encoder, fit(encoder, answers.where(window.train_filter())))
        return table.select(
            F.lit(window.fold).alias("fold"), F.lit(split).alias("split"), "row_id",
            F.col(target).alias("label"), *FEATURE_COLUMNS, *[c for encoder in own for c in encoder.defaults])

    # The tables are independent jobs; submitting them together keeps a large
    # cluster busy instead of running them one after another.
    tasks = [(window, split) for window in missing for split in (folds.TRAIN, folds.VALID)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        built = pool.map(lambda t: store.build_once(spark, targets[t[0].fold, t[1]], lambda: build(*t)), tasks)
        return paths | {(window.fold, split): path for (window, split), path in zip(tasks, built)}


def read_fold_features(spark: SparkSession, paths: dict[tuple[int, str], str],
                       fold: int | None = None, split: str | None = None) -> DataFrame:
    chosen = [p for (f, s), p in sorted(paths.items())
              if (fold is None or f == fold) and (split is None or s == split)]
    stored = spark.read.parquet(*chosen)
    built_in = ["fold", "split", "row_id", "label", *FEATURE_COLUMNS]
    return stored.select(
        F.col("fold").cast("int"), "split", "row_id", F.col("label").cast("int"),
        *[F.col(c).cast("bigint" if c.endswith("_count") else "double") for c in FEATURE_COLUMNS],
        *[c for c in stored.columns if c not in built_in])


def fold_features(spark: SparkSession, log: DataFrame, windows: DataFrame,
                  groups: DataFrame) -> DataFrame:
    return read_fold_features(spark, fold_feature_tables(spark, log, windows, groups))


# --- jobs over a folder ----------------------------------------------------------

def fold_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold_summary(tables.interactions(spark, tables_dir), tables.cv_windows(spark, tables_dir))


def balanced_class_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balanced_class_weights(tables.interactions(spark, tables_dir),
                                  tables.cv_windows(spark, tables_dir))


def logistic_reg_strength_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistic_reg_strength(tables.interactions(spark, tables_dir),
                                 tables.cv_windows(spark, tables_dir))


def positive_class_weights_job(spark: SparkSession, tables_dir: str, fold: int = 1) -> DataFrame:
    window = folds.fold_window(folds.windows_for(spark, tables_dir), fold)
    log = tables.interactions(spark, tables_dir).where(window.train_filter())
    return positive_class_weights(question_events(log, ["row_id", LABEL]))
