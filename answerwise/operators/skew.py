"""Lookup joins that stay balanced when one key holds a large share of the rows.

A left join of a large table to a keyed state table shuffles both on the
key, so a key holding a third of the rows lands in one task.  Here the state
is fitted first, so it says which keys are hot: a key is hot when its
weight is at least ``hot_share`` of the total.  At most ``1 / hot_share``
keys can be hot, so their list is small by construction and is broadcast.
Rows of hot keys (and rows with a null key, which never match) get a salt
from their row id; the state rows of hot keys are repeated once per salt.
The join then runs on (key, salt): one pass over the large table, and a hot
key's rows are spread over ``salts`` tasks.

States are merged, never broadcast: they shrink a lot when shuffled, so Spark
would take them for small tables and gather them on its driver, for every lookup
of every fold at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerwise.session import ensure_checkpoint_dir

HOT_SHARE = 0.001
SALTS = 64


@dataclass
class KeyedLookup:
    """A fitted state ready to be joined: committed rows plus its hot keys (if any)."""
    state: DataFrame
    keys: list[str]
    hot_keys: DataFrame | None
    salts: int = SALTS

    def join(self, rows: DataFrame, salt_from: str | list[str] = "row_id") -> DataFrame:
        keys = self.keys
        if self.hot_keys is None:
            return rows.join(self.state.hint("merge"), on=keys, how="left")
        salts_of = [salt_from] if isinstance(salt_from, str) else salt_from
        hot_b = F.broadcast(self.hot_keys)
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        salted_rows = (rows.join(hot_b, on=keys, how="left")
                       .withColumn("_salt", F.when(F.col("_hot") | null_key,
                                                   F.pmod(F.xxhash64(*salts_of), F.lit(self.salts)))
                                   .otherwise(F.lit(0)).cast("int"))
                       .drop("_hot"))
        salted_state = (self.state.join(hot_b, on=keys, how="left")
                        .withColumn("_salt", F.explode(
                            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(self.salts - 1)))
                            .otherwise(F.array(F.lit(0)))))
                        .drop("_hot"))
        return salted_rows.join(salted_state.hint("merge"), on=[*keys, "_salt"], how="left").drop("_salt")


def prepare_lookup(state: DataFrame, keys: list[str], weight: str, hot_share: float = HOT_SHARE,
                   salts: int = SALTS) -> KeyedLookup:
    """Checkpoint ``state`` (one row per key, with a ``weight`` column) and find its hot keys.

    The checkpoint makes the hot-key scan and every later join read the same
    committed rows, and means the state is computed once however many
    tables are joined to it.
    """
    ensure_checkpoint_dir(state.sparkSession)
    state = state.checkpoint(eager=True)
    total = state.agg(F.sum(weight)).first()[0] or 0
    if not total:
        return KeyedLookup(state, keys, None, salts)
    hot = (state.where(F.col(weight) >= F.lit(hot_share * total)).select(*keys)
           .withColumn("_hot", F.lit(True)))
    if hot.limit(1).count() == 0:
        return KeyedLookup(state, keys, None, salts)
    return KeyedLookup(state, keys, hot, salts)


def salted_left_join(rows: DataFrame, state: DataFrame, keys: list[str], weight: str,
                     salt_from: str | list[str] = "row_id", hot_share: float = HOT_SHARE,
                     salts: int = SALTS) -> DataFrame:
    """``rows`` left-joined to ``state`` on ``keys``, hot keys salted."""
    return prepare_lookup(state, keys, weight, hot_share, salts).join(rows, salt_from)


def hot_keys_of(rows: DataFrame, keys: list[str], hot_share: float = HOT_SHARE) -> DataFrame:
    """Keys that hold at least ``hot_share`` of ``rows``: at most ``1 / hot_share`` of them."""
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = per_key.agg(F.sum("_rows").alias("_total"))
    return (per_key.crossJoin(F.broadcast(total))               # total is a single row
            .where(F.col("_rows") >= F.lit(hot_share) * F.col("_total"))
            .select(*keys, F.lit(True).alias("_hot")))


def balanced_left_join(rows: DataFrame, state: DataFrame, keys: list[str], salt_from: str | list[str] = "row_id",
                       counted: DataFrame | None = None, hot_share: float = HOT_SHARE,
                       salts: int = SALTS) -> DataFrame:
    """``rows`` left-joined to ``state``, salting the keys that are hot among the rows themselves.

    Keys that the state lacks are salted too.  ``counted`` may hold the same keys in a table that is
    cheaper to read than ``rows``; it only decides what is hot, never the result.
    """
    hot = hot_keys_of(rows if counted is None else counted, keys, hot_share)
    return KeyedLookup(state, keys, hot, salts).join(rows, salt_from)
