"""Running totals per key in a total order, safe against a key that holds most rows.

A window ``partitionBy(key).orderBy(...)`` puts each key in one task, so a
shared account with a third of the log becomes one giant sort.  Instead the
rows are range-partitioned on (key, order): the range bounds are sampled from
the data, so a hot key is cut into several slices by its order columns.  Each
slice is summed, the slice sums are prefix-summed per key (a table with one
row per key and slice, never large), and every row adds its slice offset to
the running total inside its slice.

The slice a row lands in must not change between the two uses, so the sliced
rows are checkpointed into the cluster's shared checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerwise.session import ensure_checkpoint_dir


def _slices(df: DataFrame, order: list[str], n_slices: int | None) -> DataFrame:
    spark = df.sparkSession
    n = n_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def running_totals(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                   inclusive: bool = False, n_slices: int | None = None) -> DataFrame:
    """Add ``<value>_before`` (or ``<value>_through`` when ``inclusive``) for every value column.

    ``keys`` may be empty (one global order).  ``order`` must make rows of a
    key totally ordered, e.g. (ts, row_id).  Null values add nothing.
    """
    suffix = "_through" if inclusive else "_before"
    sliced = _slices(df, [*keys, *order], n_slices)
    part = [*keys, "_slice"]

    totals = sliced.groupBy(*part).agg(*[F.sum(F.coalesce(F.col(v), F.lit(0))).alias(v)
                                         for v in values])
    w_prev = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0)))
    w_prev = w_prev.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[F.coalesce(F.sum(v).over(w_prev), F.lit(0)).alias(f"_base_{v}")
                                     for v in values])

    end = 0 if inclusive else -1
    w_in = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    within = sliced.select("*", *[F.coalesce(F.sum(F.coalesce(F.col(v), F.lit(0))).over(w_in),
                                             F.lit(0)).alias(f"_in_{v}") for v in values])
    out = within.join(offsets, on=part, how="left")
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_base_{v}") + F.col(f"_in_{v}"))
    return out.drop("_slice", *[f"_base_{v}" for v in values], *[f"_in_{v}" for v in values])
