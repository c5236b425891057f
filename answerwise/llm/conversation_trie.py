"""Prefix trie of conversations: what a training run saves by reading shared openings once.

Every distinct sequence of first turns is a node.  Totals over a node's subtree
are passed upwards by time-forward processing: nodes are sorted by level, the
deepest first, each sends its totals to its parent through a priority queue, and
the parent finds them there when its turn comes.  One pass serves the whole
tree, and neither the nodes nor the queue have to fit in memory.

Nodes with few conversations lie in small subtrees.  Each of these is a shard,
and all shards are processed side by side.  The totals of the shards' roots are
summed per parent and enter the next tier, where the shards are the subtrees of
nodes with more conversations, cut where the first tier begins.  So no shard
grows with the data, however many conversations share an opening.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
import pickle
import tempfile
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerwise.llm.storage import stored
from answerwise.operators.running import running_totals

#: A node of tier t has at most the (t + 1)-th power of this many conversations, so a shard has at most this many
#: nodes at each depth.
TIER = 256
#: Messages that a queue holds in memory.
QUEUE_LIMIT = 1 << 20
#: Identifiers that are joined to one text before hashing lie in a range of this length.
ID_RANGE = 1 << 16


class SpillingQueue:
    """Priority queue that writes sorted runs to the executor's spill folder beyond ``limit`` items."""

    def __init__(self, limit: int = QUEUE_LIMIT):
        self.limit, self.items, self.runs, self.numbers = limit, [], [], itertools.count()

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            run = self._write(sorted(self.items))
            self.items = []
            heapq.heappush(self.runs, (next(run), next(self.numbers), run))

    @staticmethod
    def _write(items: list[tuple]) -> Iterator[tuple]:
        # unnamed, so it goes with the task; a task that is run again makes its own
        with tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None) as file:
            for item in items:
                pickle.dump(item, file)
            size = len(items)
            del items
            file.seek(0)
            yield from (pickle.load(file) for _ in range(size))

    def take(self, key: tuple) -> Iterator[tuple]:
        """Remove and return all items that start with ``key``, and drop smaller ones, whose turn has passed."""
        while True:
            spilled = bool(self.runs) and (not self.items or self.runs[0][0] < self.items[0])
            first = self.runs[0][0] if spilled else self.items[0] if self.items else None
            if first is None or first[:len(key)] > key:
                return
            if spilled:
                _, number, run = self.runs[0]
                follows = next(run, None)
                if follows is None:
                    heapq.heappop(self.runs)
                else:
                    heapq.heapreplace(self.runs, (follows, number, run))
            else:
                heapq.heappop(self.items)
            if first[:len(key)] == key:
                yield first


def _turn_key(depth: Column, *sums: Column) -> Column:
    """Name of a node: its depth and two sums over its turns' hashes, each of which tells the turn's place."""
    return F.md5(F.concat_ws(",", depth.cast("string"), *[s.cast("string") for s in sums]))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``bytes`` (of the last text) for each prefix of each conversation.

    Turns are counted and their hashes summed in slices, so a conversation with most of the turns is spread
    over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"), F.lit(1).cast("long").alias("depth"))
    order = ["turn", "a", "b"]
    placed = running_totals(rows, ["conv_id"], order, ["depth"], inclusive=True)
    exact = "decimal(20,0)"                                  # sums of hashes exceed a long
    hashed = placed.select("conv_id", "bytes", F.col("depth_through").cast("long").alias("depth"),
                           F.xxhash64("depth_through", "a").cast(exact).alias("a"),
                           F.xxhash64("depth_through", "b").cast(exact).alias("b"))
    summed = running_totals(hashed, ["conv_id"], ["depth"], ["a", "b"])
    node = _turn_key(F.col("depth"), *[(F.col(f"{c}_before") + F.col(c)).cast("decimal(38,0)") for c in "ab"])
    parent = _turn_key(F.col("depth") - 1, *[F.col(f"{c}_before").cast("decimal(38,0)") for c in "ab"])
    root = _turn_key(F.lit(0), F.lit(0), F.lit(0))
    every = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.select("conv_id"))
    starts = every.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).cast("long").alias("bytes"))
    return stored(starts.union(summed.select("conv_id", "depth", node.alias("node"), parent.alias("parent"), "bytes")))


TOTALS = ("saved_tokens", "n_children", "n_leaves")


def _time_forward(limit: int):
    """Pass totals from nodes to parents; rows come sorted by falling depth, then by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(limit)
        for batch in batches:
            columns = batch.to_pydict()
            totals = zip(columns["node"], columns["parent"], columns["depth"], columns["saved_tokens"],
                         columns["n_children"], columns["n_leaves"])
            done = []
            for node, parent, depth, saved, children, leaves in totals:
                for _, _, more_leaves, more_saved in queue.take((-depth, node)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves = leaves if children else 1
                done.append((saved, children, leaves))
                if parent is not None:
                    queue.push((1 - depth, parent, leaves, saved))
            columns["saved_tokens"], columns["n_children"], columns["n_leaves"] = zip(*done) if done else ([], [], [])
            yield pa.RecordBatch.from_pydict(columns, batch.schema)
    return run


def _with_totals(nodes: DataFrame, limit: int) -> DataFrame:
    rows = nodes.select("node", "parent", "shard", "conv_id", "depth", "n_convs", *TOTALS)
    return rows.sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_time_forward(limit), rows.schema)


def member_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ``conv_id`` values, ascending and joined by commas.

    A hash has to read its input in order, so a node's identifiers are first joined to a few long texts, which
    a task then reads one after another.
    """
    parts = (ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    state.update(b"," + ids.encode())
                    continue
                done += [(node, state.hexdigest())] if state else []
                node, state = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)],
                                             ["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return (parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(digest, "node string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tier_size: int = TIER,
                queue_limit: int = QUEUE_LIMIT) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns aren't read.  Turns are ordered by
    ``turn``, null first; equal numbers are ordered by a hash of the turn, so repeated rows are repeated turns.
    Null roles and texts count as empty.  Turns without a ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name further ones that have no turns.

    Nodes have ``node`` (a name), ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree) and ``saved_tokens``
    (over the subtree, the bytes of last texts that members share with an earlier one).  Without any
    conversation there are no nodes.
    """
    prefixes = _prefixes(turns, conversations)
    nodes = stored(prefixes.groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.count("conv_id").alias("n_convs"), ((F.count("conv_id") - 1) * F.first("bytes")).alias("saved_tokens"))
        .withColumns({"n_children": F.lit(0).cast("long"), "n_leaves": F.lit(0).cast("long")}))
    most = nodes.agg(F.max("n_convs")).first()[0] or 0
    tier, tiers = F.lit(0), 1
    while tier_size ** tiers < most:
        tier, tiers = tier + (F.col("n_convs") > tier_size ** tiers).cast("int"), tiers + 1

    # a shard is named after its root, the first node of its tier on a conversation's way down
    tiered = nodes.withColumn("tier", tier)
    raised = tiered.where("tier > 0").select("node", "tier")
    shards = (prefixes.join(raised, "node", "left").groupBy("conv_id", F.coalesce("tier", F.lit(0)).alias("tier"))
              .agg(F.min_by("node", "depth").alias("shard")))
    tiered = stored(tiered.join(shards, ["conv_id", "tier"]))
    done, sent = [], None
    for level in range(tiers):
        rows = tiered.where(F.col("tier") == level)
        if sent is not None:
            sums = sent.groupBy("node").agg(*[F.sum(c).alias(f"sent_{c}") for c in TOTALS])
            rows = rows.join(sums, "node", "left").withColumns(
                {c: F.col(c) + F.coalesce(f"sent_{c}", F.lit(0)) for c in TOTALS})
        done.append(stored(_with_totals(rows.repartition("shard"), queue_limit)))
        roots = (done[-1].where("node = shard and parent is not null").groupBy(F.col("parent").alias("node"))
                 .agg(F.sum("saved_tokens").alias("saved_tokens"), F.count("node").alias("n_children"),
                      F.sum("n_leaves").alias("n_leaves")))
        sent = roots if sent is None else sent.union(roots)

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = reduce(DataFrame.union, done).join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return trie, prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, **limits: int) -> DataFrame:
    """The trie's nodes with ``ends_sha256``, a digest of the conversations that end there."""
    trie, ends = prefix_trie(turns, conversations, **limits)
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return (trie.join(stored(member_digests(ends)), "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)))
