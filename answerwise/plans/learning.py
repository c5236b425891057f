"""Reports on learners and questions: drifting difficulty, lectures, discrimination, heavy accounts.

Each report takes the input tables as DataFrames; the functions ending in ``_job`` read a folder of
tables.  Redelivered copies of an event count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from answerwise.functions.columns import LABEL, is_labelled, is_question_row, labelled_value
from answerwise.operators.ability import ability_and_ease
from answerwise.operators.skew import balanced_left_join, prepare_lookup
from answerwise.sources import catalogue, tables
from answerwise.sources.interactions import distinct_events

HEAVY_PER_MILLE = (1, 10, 50)      # row shares, in thousandths, above which an account counts as heavy


def utc_week(ts: str) -> Column:
    """The Monday that starts the UTC week of a timestamp, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(ts) / F.lit(86400))
    since_monday = F.pmod(day + F.lit(3), F.lit(7))          # day 0, 1970-01-01, was a Thursday
    return F.date_from_unix_date((day - since_monday).cast("int"))


def question_difficulty_drift(log: DataFrame) -> DataFrame:
    """Success rate of every question by the week in which learners first met it.

    Copies of an event are equal, so the earliest row of a learner and question is the same with or
    without them and the log needs no de-duplication.  ``drift`` is the change since the question's
    first week with a known label.
    """
    firsts = (log.where(is_question_row() & F.col("user_id").isNotNull())
              .groupBy("user_id", "content_id")
              .agg(F.min(F.struct("ts", "row_id", LABEL)).alias("first"))
              .select("content_id", "first.*"))
    weeks = (firsts.groupBy("content_id", utc_week("ts").alias("week"))
             .agg(F.count(F.lit(1)).alias("exposures"), F.count(labelled_value()).alias("labelled"),
                  F.avg(labelled_value()).alias("success_rate")))
    so_far = Window.partitionBy("content_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.withColumn("drift", F.col("success_rate") - F.first("success_rate", ignorenulls=True).over(so_far))


def ability_and_difficulty(log: DataFrame) -> DataFrame:
    """Success rates of learners and questions, adjusted for whom they met.

    A hard question that mostly strong learners tried gets a lower rate than its raw one, and a learner who was
    given easy questions too.  ``adjusted_rate`` is the rate against an average opponent.
    """
    answers = distinct_events(log.where(is_labelled() & F.col("user_id").isNotNull())
                              .select("row_id", "user_id", "content_id", LABEL))
    users, questions = ability_and_ease(answers)

    def side(entity: str, rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.lit(entity).alias("entity"), F.col(key).alias("id"), "answers",
                           (F.col("right") / F.col("answers")).alias("raw_rate"),
                           (1 / (1 + F.exp(-F.col("x")))).alias("adjusted_rate"))

    return side("user", users, "user_id").unionByName(side("question", questions, "content_id"))


def regrade_answers(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Labels with those that grading lost filled in from the answer key, and how each came about.

    A question has a key if its records name one choice and no other.  ``outcome`` is 'given', 'contradicted'
    (given, but the key says otherwise), 'recovered' or 'lost'.
    """
    def choice(name: str) -> Column:
        return F.when(F.col(name).between(0, 3), F.col(name))

    key = (questions.groupBy(F.col("question_id").alias("content_id"))
           .agg(F.min(choice("correct_answer")).alias("_low"), F.max(choice("correct_answer")).alias("_high"))
           .where("_low = _high").select("content_id", F.col("_low").alias("_key")))
    answers = distinct_events(log.where("content_type_id = 0").select("row_id", "content_id", "user_answer", LABEL))
    graded = balanced_left_join(answers, key, ["content_id"])
    check = (choice("user_answer") == F.col("_key")).cast("int")
    given = F.when(is_labelled(), F.col(LABEL))
    outcome = (F.when(given != check, "contradicted").when(given.isNotNull(), "given")
               .when(check.isNotNull(), "recovered").otherwise("lost"))
    return graded.select("row_id", F.coalesce(given, check).alias("label"), outcome.alias("outcome"))


def lecture_effect(log: DataFrame, clean_catalogue: DataFrame, lectures: DataFrame) -> DataFrame:
    """Success on questions of a tag, with and without an earlier lecture of that tag by the same learner.

    Only the first lecture of each learner and tag matters, so lectures are reduced to it before the join.
    """
    lecture_tags = lectures.select("tag").distinct()
    question_tags = (clean_catalogue
                     .select("content_id", F.explode(F.array_distinct(F.split("tags", r"[ \t\r\n]+"))).alias("_piece"))
                     .join(lecture_tags, F.col("_piece") == F.col("tag").cast("string")).select("content_id", "tag"))
    first_lecture = (log.where((F.col("content_type_id") == 1) & F.col("user_id").isNotNull())
                     .select("user_id", F.col("content_id").alias("lecture_id"), "ts", "row_id")
                     .join(lectures.select("lecture_id", "tag"), on="lecture_id")
                     .groupBy("user_id", "tag").agg(F.min(F.struct("ts", "row_id")).alias("_lecture")))
    answers = distinct_events(log.where((F.col("content_type_id") == 0) & is_labelled() & F.col("user_id").isNotNull())
                              .select("row_id", "ts", "user_id", "content_id", LABEL))
    tagged = answers.join(question_tags, on="content_id")
    seen = F.col("_lecture").isNotNull() & (F.col("_lecture") < F.struct("ts", "row_id"))
    label = labelled_value()
    return (balanced_left_join(tagged, first_lecture, ["user_id", "tag"])
            .withColumn("_with", seen).groupBy("tag")
            .agg(F.count(F.when(F.col("_with"), label)).alias("answers_with"),
                 F.avg(F.when(F.col("_with"), label)).alias("rate_with"),
                 F.count(F.when(~F.col("_with"), label)).alias("answers_without"),
                 F.avg(F.when(~F.col("_with"), label)).alias("rate_without"))
            .withColumn("effect", F.col("rate_with") - F.col("rate_without")))


def question_discrimination(log: DataFrame) -> DataFrame:
    """Correlation between the answers to a question and each learner's success on all other questions.

    Answers are summed per learner and question first; the success elsewhere is the learner's total
    less that sum.  Learners with no other question are left out.
    """
    answers = distinct_events(log.where(is_labelled() & F.col("user_id").isNotNull())
                              .select("row_id", "user_id", "content_id", LABEL))
    pairs = answers.groupBy("user_id", "content_id").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("right"))
    learners = pairs.groupBy("user_id").agg(F.sum("n").alias("all_n"), F.sum("right").alias("all_right"),
                                            F.count(F.lit(1)).alias("_pairs"))
    joined = prepare_lookup(learners, ["user_id"], "_pairs").join(pairs, salt_from="content_id")
    rest = F.try_divide((F.col("all_right") - F.col("right")).cast("double"), F.col("all_n") - F.col("n"))
    each = (joined.withColumn("rest", rest)
            .select("content_id", "rest", "right", F.explode(F.sequence(F.lit(1).cast("bigint"), "n")).alias("_i"))
            .select("content_id", "rest",
                    F.when(F.col("rest").isNotNull(), (F.col("_i") <= F.col("right")).cast("double")).alias("label")))
    varied = (F.min("label") < F.max("label")) & (F.min("rest") < F.max("rest"))
    correlation = F.try_divide(F.covar_pop("label", "rest"), F.stddev_pop("label") * F.stddev_pop("rest"))
    return each.groupBy("content_id").agg(
        F.count("label").alias("answers"), F.avg("label").alias("success_rate"),
        F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("discrimination"))


def heavy_account_share(log: DataFrame, per_mille: tuple[int, ...] = HEAVY_PER_MILLE) -> DataFrame:
    """Share of accounts, rows and labels that belongs to accounts above each row-share threshold.

    Rows without an account count among all rows only.  Shares of nothing are null.
    """
    accounts = (distinct_events(log.select("row_id", "user_id", LABEL)).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count(labelled_value()).alias("labels")))
    totals = accounts.agg(F.sum("n").alias("all_n"), F.sum("labels").alias("all_labels"),
                          F.count("user_id").alias("all_accounts"))

    def share(limit: int) -> Column:
        heavy = F.col("user_id").isNotNull() & (F.col("n") * 1000 > F.col("all_n") * limit)
        return F.struct(F.lit(limit).alias("per_mille"), F.count(F.when(heavy, F.lit(1))).alias("accounts"),
                        F.coalesce(F.sum(F.when(heavy, F.col("n"))), F.lit(0)).alias("n"),
                        F.coalesce(F.sum(F.when(heavy, F.col("labels"))), F.lit(0)).alias("labels"))

    shares = (accounts.crossJoin(F.broadcast(totals))           # totals is a single row
              .agg(F.array(*[share(p) for p in per_mille]).alias("_s"), F.max("all_n").alias("all_n"),
                   F.max("all_labels").alias("all_labels"), F.max("all_accounts").alias("all_accounts"))
              .select(F.explode("_s").alias("_s"), "all_n", "all_labels", "all_accounts"))
    return shares.select("_s.per_mille", "_s.accounts",
                         F.try_divide(F.col("_s.accounts").cast("double"), "all_accounts").alias("user_share"),
                         F.try_divide(F.col("_s.n").cast("double"), "all_n").alias("row_share"),
                         F.try_divide(F.col("_s.labels").cast("double"), "all_labels").alias("label_share"))


# --- jobs over a folder of tables ------------------------------------------------

def question_difficulty_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_difficulty_drift(tables.interactions(spark, tables_dir))


def ability_and_difficulty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ability_and_difficulty(tables.interactions(spark, tables_dir))


def regrade_answers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regrade_answers(tables.interactions(spark, tables_dir), tables.questions(spark, tables_dir))


def lecture_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lecture_effect(tables.interactions(spark, tables_dir), catalogue.catalogue(spark, tables_dir),
                          tables.lectures(spark, tables_dir))


def question_discrimination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return question_discrimination(tables.interactions(spark, tables_dir))


def heavy_account_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_account_share(tables.interactions(spark, tables_dir))
