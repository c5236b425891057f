"""Encoder state kept current from the interaction stream.

The log is read as a file stream.  Redelivered copies are dropped by event id,
against the ids that earlier batches stored by arrival day, so no row is lost
for being late.  Every micro-batch is reduced to per-key partial sums (labelled
attempts and correct answers), which are added to the stored state table; the
sum form makes the update exact whatever the batch sizes or order.

Each micro-batch writes one new state version keyed by its batch id, and a
version is reused only after its write committed.  The stream's checkpoint
records which input was consumed, so a restart after a stop neither skips
nor double-counts a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.functions.columns import LABEL, all_not_null, is_labelled, is_question_row
from answerwise.operators.encoders import QUESTION, TAG_GROUP, USER, EncoderSpec
from answerwise.sources import schemas, store, tables

MAX_BATCH_BYTES = 64 << 30     # input files that one micro-batch takes, unless a number of files is given


def interaction_stream(spark: SparkSession, tables_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The folder's interaction files as a stream, with the declared schema.

    ``interactions.parquet`` may be a folder of part files (each new file is
    a new arrival) or a single file; files named ``interactions*.parquet``
    next to it are picked up as they arrive.
    """
    reader = spark.readStream.schema(schemas.INTERACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    table = tables.table_path(tables_dir, "interactions")
    if store.is_dir(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", "interactions*.parquet").parquet(tables_dir)


def _arrival_ids() -> list[Column]:
    return [F.col("row_id"), F.floor(F.unix_seconds("ingested_at") / F.lit(86400)).cast("int").alias("arrival_day")]


def without_seen(spark: SparkSession, batch: DataFrame, earlier: list[str]) -> DataFrame:
    """One row for each event of the batch that none of the ``earlier`` tables of ids has.

    Copies of an event share its ``ingested_at``, so only the ids that earlier batches stored for
    the batch's own arrival days are read.  Rows may arrive in any order and as late as they like.
    """
    new = batch.dropDuplicates(["row_id"])
    if not earlier:
        return new
    days = [r[0] for r in batch.select(_arrival_ids()[1]).distinct().collect()]
    wanted = F.col("arrival_day").isin([d for d in days if d is not None])
    seen = (spark.read.schema("row_id bigint, arrival_day int").parquet(*earlier)
            .where(wanted | F.col("arrival_day").isNull()).select(F.col("row_id").alias("seen_id")))
    return new.join(seen, F.col("row_id").eqNullSafe(F.col("seen_id")), "left_anti")


def store_ids(spark: SparkSession, new: DataFrame, base: str) -> None:
    """Remember the ids of events, so that ``without_seen`` leaves out later copies."""
    store.build_once(spark, base, lambda: new.select(*_arrival_ids()).repartitionByRange("arrival_day", "row_id")
                     .sortWithinPartitions("arrival_day"))


def unseen(spark: SparkSession, batch: DataFrame, batch_id: int, base: str) -> DataFrame:
    """One row for each event of the batch that no earlier batch had."""
    new = without_seen(spark, batch, [path for number, path in _versions(spark, f"{base}/seen") if number < batch_id])
    store_ids(spark, new, f"{base}/seen/batch={batch_id:012d}")
    return new


def partial_state(rows: DataFrame, spec: EncoderSpec) -> DataFrame:
    """(keys, n, s): labelled question rows and the sum of their labels, per non-null key."""
    keys = list(spec.keys)
    return (rows.where(is_question_row(spec.label) & all_not_null(keys))
            .groupBy(*keys)
            .agg(F.count(F.when(is_labelled(spec.label), F.lit(1))).alias("n"),
                 F.sum(F.when(is_labelled(spec.label), F.col(spec.label))).cast("bigint").alias("s")))


def add_partials(old: DataFrame | None, new: DataFrame, keys: list[str],
                 sums: list[str]) -> DataFrame:
    if old is None:
        return new
    both = old.select(*keys, *sums).unionByName(new.select(*keys, *sums))
    return both.groupBy(*keys).agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
                                     for c in sums])


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Batch number and path of every committed table in a folder of ``batch=<number>`` tables."""
    out = []
    for d in store.list_dirs(spark, folder):
        name = d.rsplit("/", 1)[-1]
        if name.startswith("batch="):
            done = store.completed_attempt(spark, d)
            if done:
                out.append((int(name.split("=", 1)[1]), done))
    return sorted(out)


def latest_state_path(spark: SparkSession, base: str, before: int | None = None) -> str | None:
    versions = [(b, p) for b, p in _versions(spark, f"{base}/state") if before is None or b < before]
    return versions[-1][1] if versions else None


def run_stateful_stream(spark: SparkSession, stream: DataFrame, base: str,
                        to_partial: Callable[[DataFrame], DataFrame], keys: list[str],
                        sums: list[str], finish: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Consume everything available, adding each batch's partial sums to the stored state.

    Returns the path of the newest committed state version.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        target = f"{base}/state/batch={batch_id:012d}"
        if store.completed_attempt(spark, target):
            return
        prev_path = latest_state_path(spark, base, before=batch_id)
        prev = spark.read.parquet(prev_path) if prev_path else None
        merged = add_partials(prev, to_partial(unseen(spark, batch, batch_id, base)), keys, sums)
        if finish is not None:
            merged = finish(merged)
        store.build_once(spark, target, lambda: merged)

    query = (stream.writeStream
             .foreachBatch(merge)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return latest_state_path(spark, base)


def _state_view(spark: SparkSession, path: str | None, spec: EncoderSpec, schema_keys: str) -> DataFrame:
    keys = list(spec.keys)
    if path is None:
        return spark.createDataFrame([], f"{schema_keys}, {spec.count_col} bigint, {spec.mean_col} double")
    st = spark.read.parquet(path)
    return st.select(*keys, F.col("n").cast("bigint").alias(spec.count_col),
                     F.try_divide(F.col("s").cast("double"), F.col("n")).alias(spec.mean_col))


def stream_encoder_state(spark: SparkSession, stream: DataFrame, spec: EncoderSpec, base: str,
                         prepare: Callable[[DataFrame], DataFrame] | None = None) -> str:
    keys = list(spec.keys)

    def to_partial(batch: DataFrame) -> DataFrame:
        rows = prepare(batch) if prepare else batch
        return partial_state(rows, spec)

    return run_stateful_stream(spark, stream, base, to_partial, keys, ["n", "s"])


def _base(spark: SparkSession, name: str, tables_dir: str, extra: str = "") -> str:
    """Folder of a stream's state and checkpoint: one for each input folder, whatever files arrive in it."""
    source = store.qualify(spark, tables.table_path(tables_dir, "interactions"))
    return f"{store.workspace(spark)}/streams/{name}/{store.digest(source, extra)}"


def stream_user_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _base(spark, "user_state", tables_dir)
    path = stream_encoder_state(spark, interaction_stream(spark, tables_dir), USER, base)
    return _state_view(spark, path, USER, "user_id bigint")


def stream_question_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _base(spark, "question_state", tables_dir)
    path = stream_encoder_state(spark, interaction_stream(spark, tables_dir), QUESTION, base)
    return _state_view(spark, path, QUESTION, "content_id bigint")


def stream_tag_group_state(spark: SparkSession, tables_dir: str, groups: DataFrame) -> DataFrame:
    """Tag-group state; each batch is joined to the (static) tag groups before summing."""
    groups = groups.select("content_id", "tag_group")
    base = _base(spark, "tag_group_state", tables_dir, store.content_version(groups))

    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("content_id", LABEL).join(groups, on="content_id", how="left")

    path = stream_encoder_state(spark, interaction_stream(spark, tables_dir), TAG_GROUP, base, prepare)
    view = _state_view(spark, path, TAG_GROUP, "tag_group int")
    return view.select(F.col("tag_group").cast("int"), TAG_GROUP.count_col, TAG_GROUP.mean_col)
