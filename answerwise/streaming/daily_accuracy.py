"""Daily attempts and success rate by event day, from the interaction stream.

A labelled question row of event day D (UTC) counts when it arrives before
the start of D + 3 days, i.e. within two days after D ends; later rows are
counted as ``late_dropped`` and never change the day's figures.  The rule is
decided per row from its own ``ts`` and ``ingested_at``, so the result does
not depend on how the stream is cut into batches.

Each batch adds its per-day sums to the stored day table.  A day is final
once the stream's arrival clock (the latest ``ingested_at`` seen) passes its
allowance; newly final days are appended to the ``emitted`` table exactly
once per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.functions.columns import LABEL, is_labelled, is_question_row
from answerwise.sources import store
from answerwise.streaming import encoder_state

ALLOWANCE_DAYS = 3     # a row of day D counts when it arrives before D + 3 days


def _utc_day_number(ts: str = "ts"):
    """Days since 1970-01-01 of an instant, in UTC whatever the session time zone."""
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400))


def _day_start(day_col: str = "day"):
    return F.timestamp_seconds(F.unix_date(F.col(day_col)).cast("bigint") * F.lit(86400))


def classify(rows: DataFrame, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """(day, on_time, label, ingested_at) for labelled question rows."""
    lab = rows.where(is_question_row() & is_labelled())
    day_no = _utc_day_number("ts")
    day = F.date_from_unix_date(day_no.cast("int"))
    closes = F.timestamp_seconds((day_no + F.lit(allowance_days)) * F.lit(86400))
    return lab.select(day.alias("day"), (F.col("ingested_at") < closes).alias("on_time"),
                      F.col(LABEL).alias("label"), "ingested_at")


def day_partials(rows: DataFrame) -> DataFrame:
    c = classify(rows)
    on = F.col("on_time")
    return c.groupBy("day").agg(
        F.count(F.when(on, F.lit(1))).cast("bigint").alias("attempts"),
        F.count(F.when(on & (F.col("label") == 1), F.lit(1))).cast("bigint").alias("correct"),
        F.count(F.when(~on, F.lit(1))).cast("bigint").alias("late_dropped"),
        F.max("ingested_at").alias("last_arrival"))


def _merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
    if old is None:
        return new
    both = old.unionByName(new)
    return both.groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c)
                                     for c in ("attempts", "correct", "late_dropped")],
                                   F.max("last_arrival").alias("last_arrival"))


def run(spark: SparkSession, stream: DataFrame, base: str,
        allowance_days: int = ALLOWANCE_DAYS) -> str | None:
    def merge(batch: DataFrame, batch_id: int) -> None:
        prev_path = encoder_state.latest_state_path(spark, base, before=batch_id)
        prev = spark.read.parquet(prev_path) if prev_path else None
        # after a stop between the two writes, the state is there and only the emitted days are missing
        path = store.build_once(spark, f"{base}/state/batch={batch_id:012d}", lambda: _merge(
            prev, day_partials(encoder_state.unseen(spark, batch, batch_id, base))))
        state = spark.read.parquet(path)
        clock = state.agg(F.max("last_arrival")).first()[0]
        if clock is None:
            return
        closes = _day_start() + F.make_interval(days=F.lit(allowance_days))
        newly = state.where(closes <= F.lit(clock))
        if prev is not None:
            prev_clock = prev.agg(F.max("last_arrival")).first()[0]
            if prev_clock is not None:
                newly = newly.where(closes > F.lit(prev_clock))
        store.build_once(spark, f"{base}/emitted/batch={batch_id:012d}",
                         lambda: newly.select("day", "attempts", "correct"))

    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return encoder_state.latest_state_path(spark, base)


def streaming_daily_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = encoder_state._base(spark, "daily_accuracy", tables_dir)
    path = run(spark, encoder_state.interaction_stream(spark, tables_dir), base)
    if path is None:
        return spark.createDataFrame([], "day date, attempts bigint, correct bigint, accuracy double, "
                                         "late_dropped bigint")
    st = spark.read.parquet(path)
    return st.select("day", "attempts", "correct",
                     F.try_divide(F.col("correct").cast("double"), F.col("attempts")).alias("accuracy"),
                     "late_dropped")
