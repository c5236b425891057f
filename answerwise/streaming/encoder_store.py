"""Stored state of any encoder, fed by history, later batches and streams alike.

Every batch adds one small table with the state of its own new events, so keys that it doesn't touch are
not written again.  Reading merges those tables; once ``MOST_PARTS`` have piled up, a snapshot sums them up.
Copies of an event count once, also across batches: each batch stores the ids it counted, and later ones
leave those out.  One writer at a time may add to a store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.operators.own_encoders import Encoder, TimeDecayedRate
from answerwise.sources import store, tables
from answerwise.streaming.encoder_state import store_ids, without_seen

MOST_PARTS = 20


@dataclass(frozen=True)
class EncoderStore:
    spark: SparkSession
    encoder: Encoder
    base: str

    def _tables(self, folder: str, table: str) -> dict[str, str]:
        """Name and path of the committed tables in a folder of named entries."""
        found = {d.rsplit("/", 1)[-1]: store.completed_attempt(self.spark, f"{d}/{table}")
                 for d in store.list_dirs(self.spark, f"{self.base}/{folder}")}
        return {name: path for name, path in found.items() if path}

    def add(self, rows: DataFrame, batch: str) -> None:
        """Count the events of a named batch that no other batch has counted.

        A batch that was stopped part-way is added by calling again; one that was added changes nothing.
        """
        name = store.digest(batch)
        added = self._tables("parts", "state")
        if name in added:
            return
        ids = [store.completed_attempt(self.spark, f"{self.base}/parts/{other}/ids") for other in added]
        new = without_seen(self.spark, rows, ids)
        store_ids(self.spark, new, f"{self.base}/parts/{name}/ids")
        store.build_once(self.spark, f"{self.base}/parts/{name}/state", lambda: self.encoder.partial(new))
        self._sum_up()

    def follow(self, stream: DataFrame, name: str) -> None:
        """Add everything that a stream has available, going on where the last call stopped."""
        (stream.writeStream.foreachBatch(lambda rows, number: self.add(rows, f"{name}/{number}"))
         .option("checkpointLocation", f"{self.base}/streams/{store.digest(name)}")
         .trigger(availableNow=True).start().awaitTermination())

    def _current(self) -> tuple[list[str], list[str]]:
        """Names of all batches, and the fewest tables that hold their states."""
        parts = self._tables("parts", "state")
        covered, paths = set(), []
        for snapshot, path in self._tables("snapshots", "state").items():
            names = set(store.read_text(self.spark, f"{self.base}/snapshots/{snapshot}/batches").split())
            if len(names) > len(covered):
                covered, paths = names, [path]
        return sorted(parts), paths + [path for name, path in parts.items() if name not in covered]

    def _sum_up(self) -> None:
        names, paths = self._current()
        if len(paths) <= MOST_PARTS:
            return
        target = f"{self.base}/snapshots/{store.digest(names)}"
        if store.read_text(self.spark, f"{target}/batches") is None:
            store.write_text(self.spark, f"{target}/batches", "\n".join(names))
        store.build_once(self.spark, f"{target}/state", self.state)

    def state(self) -> DataFrame:
        """The merged state of all batches so far; there must be one."""
        return self.encoder.merge(self.spark.read.parquet(*self._current()[1]))

    def features(self) -> DataFrame:
        return self.encoder.finish(self.state())


def decayed_user_rates(spark: SparkSession, tables_dir: str, half_life: dt.timedelta = dt.timedelta(days=7),
                       cutoff: dt.datetime = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Time-decayed success rate of every learner: history up to ``cutoff``, then what arrived since."""
    log = tables.interactions(spark, tables_dir)
    encoder = TimeDecayedRate(half_life=half_life)
    version = store.digest(store.files_version(spark, log), encoder, cutoff)
    kept = EncoderStore(spark, encoder, f"{store.workspace(spark)}/own_encoders/{version}")
    arrived_before = F.col("ingested_at") < F.lit(cutoff)
    kept.add(log.where(arrived_before), "history")
    kept.add(log.where(~arrived_before), "arrived since")
    return kept.features()
