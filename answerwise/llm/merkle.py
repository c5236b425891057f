"""Merkle manifest of a table, kept as append logs in postorder.

Rows form one binary tree per group (for instance per language), in the order
of a key, and the groups' roots form a tree above them.  Builders work on
aligned runs of rows at once: each appends the nodes of its run in the order in
which they are completed, every parent right after its last child.  The runs'
roots are the leaves of the next layer of builders.

A log stores no tree structure.  How many nodes precede a node follows from the
sizes of the subtrees completed before it, so the siblings that prove a row are
addressed by position.  A proof can be checked without the table: fold the
row's digest with its siblings and compare the result with the root.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerwise.llm.storage import stored

#: A builder takes 2^BITS leaves.
BITS = 12
#: A proof, from the row up: the sibling at each level and whether it comes first.  A node without a sibling is
#: hashed alone.
STEPS = T.ArrayType(T.StructType().add("sibling", T.StringType()).add("first", T.BooleanType()))


def row_digest(values: list[str | Column]) -> Column:
    """SHA-256 over a row's values, each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a row's digest and its siblings lead to."""
    def parent(node: Column, step: Column) -> Column:
        alone = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["first"], F.concat(alone, node)).otherwise(F.concat(node, alone)), 256)
    return F.aggregate(steps, leaf, parent)


def proof_digest(steps: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the row up."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: step["sibling"]), ""), 256)


def _height(leaves: int) -> int:
    return (leaves - 1).bit_length()


def postorder_log(leaves: list[bytes], height: int) -> list[bytes]:
    """All nodes of a tree of the given height over hexadecimal digests, in order of completion."""
    log: list[bytes] = []
    waiting: list[tuple[int, bytes]] = []                    # completed nodes whose parent isn't, highest first

    def close(level: int, node: bytes) -> tuple[int, bytes]:
        before = waiting.pop()[1] if waiting and waiting[-1][0] == level else b""
        log.append(hashlib.sha256(before + node).hexdigest().encode())
        return level + 1, log[-1]

    for leaf in leaves:
        log.append(leaf)
        top = (0, leaf)
        while waiting and waiting[-1][0] == top[0]:
            top = close(*top)
        waiting.append(top)
    top = waiting.pop()
    while top[0] < height:                                   # the right edge, where nodes can lack a sibling
        top = close(*top)
    return log


def log_position(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Place of the ``index``-th node of a level in the postorder log of a tree over ``leaves`` leaves.

    Before the node's first leaf, a, come all nodes whose leaves end there: 2a less the number of ones in a's
    binary form.  Then comes the node's own subtree, of which it is the last.
    """
    first = index << level
    below = np.minimum((index + 1) << level, leaves) - first
    subtree = sum(-(-below >> k) for k in range(level + 1))
    return 2 * first - np.bitwise_count(first) + subtree - 1


def _ranked(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, each leaf's place in its ``tree``, and ``leaves``, the tree's size.

    The leaves are sorted by ranges, so a tree with most of them is spread over many tasks.  Only the counts of
    each tree in each range are summed up.
    """
    placed = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")           # the upper bits number the range
    counts = placed.groupBy("tree", part).agg(F.min("place").alias("from"), F.count("place").alias("n"))
    tree = W.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("tree", "part", (before - F.col("from")).alias("shift"), F.sum("n").over(tree).alias("leaves"))
    return (placed.withColumn("part", part).join(counts, ["tree", "part"])
            .withColumn("rank", F.col("place") + F.col("shift")).drop("part", "place", "shift"))


def _layer(leaves: DataFrame, bits: int) -> DataFrame:
    """One log per aligned run of 2^bits leaves: ``tree``, ``run``, ``runs``, ``root`` and ``nodes``."""
    def build(run: pa.Table) -> pa.Table:
        total = run.column("leaves")[0].as_py()
        run = run.select(["rank", "digest", "tree"]).sort_by("rank")
        log = postorder_log([d.encode() for d in run.column("digest").to_pylist()], min(bits, _height(total)))
        return pa.table({"tree": run.column("tree")[:1], "run": [run.column("rank")[0].as_py() >> bits],
                         "runs": [-(-total >> bits)], "root": [log[-1].decode()], "nodes": [b"".join(log)]})
    return stored(leaves.select("tree", "rank", "leaves", "digest", F.shiftright("rank", bits).alias("run"))
                  .groupBy("tree", "run").applyInArrow(build, "tree string, run long, runs long, root string, nodes binary"))


def _proved(members: DataFrame, layer: DataFrame, bits: int) -> DataFrame:
    """Append to each member its siblings in the log of its run, then those of the run's root."""
    columns = [c for c in members.columns if c != "run"]

    def prove(run: pa.Table, log: pa.Table) -> pa.Table:
        rank, total = run.column("rank").to_numpy(), run.column("leaves")[0].as_py()
        nodes = np.frombuffer(log.column("nodes")[0].as_py(), dtype="S64")
        local, size = rank & (1 << bits) - 1, min(1 << bits, total - (rank[0] >> bits << bits))
        above = log.column("above").combine_chunks().flatten()
        height = min(bits, _height(total))
        shape = (len(rank), height + len(above))
        siblings, there, first = np.zeros(shape, "S64"), np.zeros(shape, bool), np.zeros(shape, bool)
        for level in range(height):
            sibling = local >> level ^ 1
            there[:, level] = has = sibling << level < size
            siblings[has, level] = nodes[log_position(level, sibling[has], size)]
            first[:, level] = sibling & 1 == 0
        if len(above):
            higher = above.field("sibling")
            there[:, height:] = higher.is_valid().to_numpy(zero_copy_only=False)
            siblings[:, height:] = np.array([s or "" for s in higher.to_pylist()], "S64")
            first[:, height:] = above.field("first").to_numpy(zero_copy_only=False)
        texts = pa.FixedSizeBinaryArray.from_buffers(pa.binary(64), siblings.size, [None, pa.py_buffer(siblings.tobytes())])
        texts = pc.if_else(pa.array(there.ravel()), texts.cast(pa.binary()).cast(pa.string()), pa.scalar(None, pa.string()))
        steps = pa.StructArray.from_arrays([texts, pa.array(first.ravel())], ["sibling", "first"])
        offsets = pa.array(np.arange(len(rank) + 1, dtype=np.int32) * shape[1])
        return run.select(columns).append_column("steps", pa.ListArray.from_arrays(offsets, steps))

    schema = T.StructType([*members.select(columns).schema.fields, T.StructField("steps", STEPS)])
    return (members.withColumn("run", F.shiftright("rank", bits)).groupBy("tree", "run")
            .cogroup(layer.select("tree", "run", "nodes", "above").groupBy("tree", "run")).applyInArrow(prove, schema))


@dataclass
class Forest:
    """Trees over ranked leaves, and the layers of logs that hold their nodes, lowest first."""
    leaves: DataFrame
    layers: list[DataFrame]
    bits: int

    def roots(self) -> DataFrame:
        """``tree`` and ``root`` of each tree."""
        return self.layers[-1].select("tree", "root")

    def proofs(self, above: DataFrame | None = None) -> DataFrame:
        """The leaves with ``steps``, their proofs; ``above`` has further ``steps`` for each ``tree``'s root."""
        top = self.layers[-1]
        if above is None:
            members = top.withColumn("above", F.from_json(F.lit("[]"), STEPS))
        else:
            members = top.join(above.select("tree", F.col("steps").alias("above")), "tree")
        for lower in reversed(self.layers[:-1]):
            runs = lower.select("tree", F.col("run").alias("rank"), F.col("runs").alias("leaves"), "nodes")
            members = stored(_proved(runs, members, self.bits).select("tree", F.col("rank").alias("run"), "nodes",
                                                                      F.col("steps").alias("above")))
        return _proved(self.leaves, members, self.bits)


def build_forest(leaves: DataFrame, order: list[str], bits: int = BITS) -> Forest:
    """Build the trees of ``leaves``: rows with ``tree``, ``digest`` and the columns to order by."""
    ranked = _ranked(leaves, order)
    layers = [_layer(ranked, bits)]
    while layers[-1].where("runs > 1").limit(1).count():
        layers.append(_layer(layers[-1].select("tree", F.col("run").alias("rank"), F.col("runs").alias("leaves"),
                                               F.col("root").alias("digest")), bits))
    return Forest(ranked, layers, bits)


def audit(docs: DataFrame, columns: list[str], received: dict[str, Column] | None = None, by: str = "lang",
          id_col: str = "doc_id", bits: int = BITS) -> DataFrame:
    """Build the manifest of a table and prove every row against its root.

    ``columns`` are hashed in their order.  ``received`` gives, for some of them, the value that is to be
    checked, for instance one read from a copy of the table; the others count as received unchanged.

    Returns per row its id, ``leaf``, ``subroot`` (its group's root), ``root``, ``steps`` (the proof),
    ``folded_root`` (what the received row and the proof lead to) and ``verified``.  Rows with a null in ``by``
    are a group of their own, which comes first; rows with a null id come first in their group.  Rows with equal
    ids are ordered by digest, and each keeps a place of its own.  An empty table has no rows and no root.
    """
    received = received or {}
    group = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    changed = F.lit(False)
    for name, value in received.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    other = F.when(changed, row_digest([received.get(c, c) for c in columns]))
    rows = docs.select(group.alias("tree"), F.col(id_col).alias("id"), row_digest(columns).alias("digest"),
                       other.alias("received"))
    groups = build_forest(rows, ["id", "digest"], bits)
    table = build_forest(groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                               F.col("root").alias("digest")), ["group"], bits)
    upper = stored(table.proofs().join(table.roots(), "tree")
                   .select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "steps"))
    folded = fold(F.coalesce("received", "digest"), F.col("steps"))
    return (groups.proofs(upper).join(upper.select("tree", "subroot", "root"), "tree")
            .select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "steps",
                    folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
