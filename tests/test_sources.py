import pytest
from pyspark.sql import functions as F
from answerwise.sources import catalogue, folds, interactions, store, tables
from conftest import data_dir

SIMPLE = ["interactions_load", "question_rows", "duplicate_deliveries", "catalogue_conflicts",
          "questions_load", "fold_build", "fold_scan"]
JOBS = {
    "interactions_load": interactions.interactions_load,
    "question_rows": interactions.question_rows_job,
    "duplicate_deliveries": interactions.duplicate_deliveries_job,
    "catalogue_conflicts": catalogue.catalogue_conflicts_job,
    "questions_load": catalogue.questions_load,
    "fold_build": folds.fold_build,
    "fold_scan": folds.fold_scan,
}


def test_load_law_and_rerun(spark, fresh_workspace):
    d = data_dir("odd")
    raw = tables.interactions(spark, d)
    distinct_ids = raw.select("row_id").distinct().count()
    version = store.files_version(spark, raw)
    base = f"{store.workspace(spark)}/interactions/{version}"
    loaded = interactions.load_interactions(spark, raw, base)
    clean = interactions.read_clean(spark, loaded)
    quarantine = interactions.read_quarantine(spark, loaded)
    assert clean.count() + quarantine.count() == distinct_ids
    again = interactions.load_interactions(spark, raw, base)
    assert again == loaded          # committed tables are reused, never rewritten


def test_validation_rules(spark):
    rows = [  # made-up events covering each validation rule
        (1, 0, 1), (2, 0, None), (3, 1, -1), (4, 1, None), (5, 2, 0), (6, 0, 5), (7, 1, 1), (8, 0, -1)]
    df = spark.createDataFrame(rows, "row_id long, content_type_id int, answered_correctly int")
    bad = {r.row_id for r in df.where(interactions.rejection_reason().isNotNull()).collect()}
    assert bad == {5, 6, 7, 8}


def test_catalogue_rejects_conflicts_and_null_ids(spark):
    rows = [  # made-up catalogue records
        (1, 1, 0, 1, "1 2"), (1, 1, 0, 1, "1 2"),        # exact copies: one record
        (2, 2, 0, 1, "3"), (2, 2, 0, 2, "3"),            # conflicting section
        (3, 3, None, 1, None), (3, 3, None, 1, None),    # copies with nulls
        (None, 4, 0, 1, "x")]
    q = spark.createDataFrame(rows, "question_id long, bundle_id long, correct_answer int, section int, tags string")
    clean = {r.content_id for r in catalogue.clean_catalogue(q).collect()}
    assert clean == {1, 3}
    conflicts = catalogue.catalogue_conflicts(q).collect()
    assert [(r.question_id, r.records, r.rows) for r in conflicts] == [(2, 2, 2)]
    rejected = catalogue.rejected_records(q)
    assert rejected.count() == 3


def test_fold_laws(spark, fresh_workspace):
    d = data_dir("sf0.01")
    ds = folds.fold_build(spark, d)
    assert ds.groupBy("fold", "row_id").count().where("count > 1").count() == 0
    windows = folds.windows_for(spark, d)
    for a, b in zip(windows, windows[1:]):
        ta = ds.where((F.col("fold") == a.fold) & (F.col("split") == "train")).select("row_id")
        tb = ds.where((F.col("fold") == b.fold) & (F.col("split") == "train")).select("row_id")
        assert ta.subtract(tb).count() == 0
    edges = ds.groupBy("fold", "split").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()
    by = {(r.fold, r.split): r for r in edges}
    for w in windows:
        assert by[(w.fold, "train")].hi < by[(w.fold, "valid")].lo


def test_fold_tasks_hold_a_bounded_stretch_of_time(spark):
    log = spark.range(2000).selectExpr("id % 1000 as row_id", "timestamp_seconds(id % 1000) as ts")     # every event twice
    sliced = folds.time_slices(log, slice_rows=100).withColumn("task", F.spark_partition_id())
    tasks = sliced.groupBy("task").agg(F.count("*").alias("n"), (F.max("row_id") - F.min("row_id") + 1).alias("span")).collect()
    assert sum(t.n for t in tasks) == 1000
    assert all(t.n == t.span <= 250 for t in tasks)


def test_fold_scan_reads_one_fold(spark, fresh_workspace):
    d = data_dir("sf0.001")
    path = folds.fold_dataset_path(spark, tables.interactions(spark, d), tables.cv_windows(spark, d))
    plan = folds.scan_fold(spark, path, 2)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "fold" in plan
    assert folds.scan_fold(spark, path, 2).where(F.col("answered_correctly") == -1).count() == 0


def test_write_once_store(spark, fresh_workspace):
    base = f"{store.workspace(spark)}/t"
    first = store.build_once(spark, base, lambda: spark.range(3))
    second = store.build_once(spark, base, lambda: spark.range(5))
    assert first == second and spark.read.parquet(second).count() == 3


def test_questions_csv_by_header_name(spark, tmp_path):
    path = tmp_path / "questions.csv"
    path.write_text("question_id,correct_answer,bundle_id,section,tags\n1,3,10,5,7 8\n2,0,20,bad,9\n")
    assert [tuple(r) for r in tables.questions_csv(spark, str(path)).select(
        "question_id", "bundle_id", "correct_answer", "section", "tags").collect()] == [(1, 10, 3, 5, "7 8")]
    assert [r["question_id"] for r in tables.questions_csv_quarantine(spark, str(path)).collect()] == ["2"]
