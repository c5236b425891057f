"""Declared schemas of the input tables; reads never infer types."""

from pyspark.sql import types as T

INTERACTIONS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("content_id", T.LongType()),
    T.StructField("content_type_id", T.IntegerType()),
    T.StructField("task_container_id", T.IntegerType()),
    T.StructField("user_answer", T.IntegerType()),
    T.StructField("answered_correctly", T.IntegerType()),
    T.StructField("prior_question_elapsed_time", T.FloatType()),
    T.StructField("prior_question_had_explanation", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampType()),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("bundle_id", T.LongType()),
    T.StructField("correct_answer", T.IntegerType()),
    T.StructField("section", T.IntegerType()),
    T.StructField("tags", T.StringType()),
])

LECTURES = T.StructType([
    T.StructField("lecture_id", T.LongType()),
    T.StructField("tag", T.IntegerType()),
    T.StructField("section", T.IntegerType()),
    T.StructField("lecture_kind", T.StringType()),
])

CV_WINDOWS = T.StructType([
    T.StructField("fold", T.IntegerType()),
    T.StructField("train_from", T.TimestampType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_until", T.TimestampType()),
])

BY_NAME = {
    "interactions": INTERACTIONS,
    "questions": QUESTIONS,
    "lectures": LECTURES,
    "cv_windows": CV_WINDOWS,
}

INTERACTION_COLUMNS = [f.name for f in INTERACTIONS.fields]
