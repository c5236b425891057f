"""Groups of near-duplicate texts: an exact n-gram Jaccard join with prefix filtering.

Two sets of word n-grams with a Jaccard similarity of at least t must share one
of their rarest n-grams: one of the first ``n - ceil(t n) + 1`` in a common
rare-first order.  So only documents that share such a prefix n-gram are
compared, after length, positional and suffix filters, and each pair once.

Large groups of copies would still make a square of pairs.  Equal sets are one
node from the start.  Different texts are compared in rounds: first each prefix
n-gram's documents with one of them, its hub, then those of other components with
another hub, and at last all pairs whose documents aren't in one component yet.
Every link between different components is found; pairs inside a known component
need no test.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from answerwise.llm.storage import shared, stored, table
from answerwise.llm.words import hash_words, ngram_hashes, text_chunks

#: Counters for n-gram frequencies, as a power of two.  They only order n-grams: any order gives
#: the same result, a rare-first one fewer candidates.
COUNTER_BITS = 22
SLICE = 1024
#: Size of the tables that sort out rows before a join, as a power of two: 16 MB.
FILTER_BITS = 27
#: Ranges of n-gram hashes whose sizes bound an intersection from above (suffix filter), as a power of two.
RANGE_BITS = 7
#: Rounds against one hub for each prefix n-gram.  More rounds leave fewer pairs to the last, exact one.
HUB_ROUNDS = 2
#: Pairs of nodes that two components may have at one n-gram before each node brings its n-grams along to the join.
CROWDED = 8


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of every text; a shorter text is one n-gram."""
    for first, end, data, bounds in text_chunks(texts):
        words, bounds = hash_words(data, bounds)
        grams = ngram_hashes(words, n)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            else:
                yield ngram_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up slices of counters as they stream in, and report the sums on a log scale."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch[0].to_pylist(), batch[1]):
            counts = np.frombuffer(counts.as_buffer(), np.uint16)
            total[k] = total[k] + counts if k in total else counts.astype(np.int64)
    levels = [(6 * np.log2(n + 1.0)).astype(np.uint8).tobytes() for n in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(levels, pa.binary())], ["slice", "counts"])


def gram_levels(texts: DataFrame, n: int, bits: int = COUNTER_BITS) -> np.ndarray:
    """How frequent the n-grams of each hash bucket are over all texts, as 2^bits levels of one byte."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint16)
        for batch in batches:
            for grams in _sets(batch[0], n):
                at = grams & np.uint64(len(counts) - 1)
                counts[at] += counts[at] < 65535      # a bucket counts once for each text
        parts = counts.reshape(-1, SLICE)
        used = np.flatnonzero(parts.any(axis=1))
        for k in range(0, len(used), 2048):
            some = used[k:k + 2048]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([parts[i].tobytes() for i in some],
                                                                                  pa.binary())], ["slice", "counts"])

    kind = "slice int, counts binary"
    levels = np.zeros(((1 << bits) // SLICE, SLICE), np.uint8)
    for row in texts.mapInArrow(count, kind).repartition("slice").mapInArrow(_levels, kind).collect():
        levels[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return levels.reshape(-1)


def _needed(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def profiles(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Set size, set digest (``node``), sizes by hash range and rare-first prefix of every document's n-gram set."""
    counts = shared(docs.sparkSession, gram_levels(docs.select("text"), n))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        mask = np.uint64(len(frequency) - 1)
        for batch in batches:
            sizes, nodes, ranges, prefixes = [], [], [], []
            for grams in _sets(batch["text"], n):
                size = len(grams)
                sizes.append(size)
                nodes.append(_node(grams) if size else None)
                ranges.append(np.bincount(grams >> np.uint64(64 - RANGE_BITS), minlength=1 << RANGE_BITS)
                              .astype(np.uint32).tobytes())
                order = np.lexsort((grams, frequency[grams & mask]))
                prefixes.append(grams[order[:size - _needed(size, percent) + 1 if size else 0]].view(np.int64))
            lengths = np.cumsum([0, *map(len, prefixes)])
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(ranges, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(flat))],
                ["doc_id", "size", "node", "ranges", "prefix"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, size long, node long, ranges binary, prefix array<long>")


def _node(grams: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def member_bits(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit table of the 64-bit values in the column ``key``: a small first test for membership.

    Its size is fixed.  A full table lets more rows through to the join that follows, never fewer.
    """
    part = F.shiftrightunsigned("key", 64 - bits + 13)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(1 << bits - 3, np.uint8)
        for batch in batches:
            at = batch[0].to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            np.bitwise_or.at(own, (at >> np.uint64(3)).astype(np.int64), np.uint8(128) >> (at & np.uint64(7)).astype(np.uint8))
        parts = own.reshape(-1, 1024)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([parts[k].tobytes() for k in used], pa.binary())],
                                         ["part", "bits"])

    table_ = np.zeros((1 << bits - 13, 1024), np.uint8)
    for row in keys.select("key").repartition(part).mapInArrow(fill, "part long, bits binary").collect():
        table_[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table_.reshape(-1)


def may_hold(table_: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit values may be in a bit table; false for those that certainly aren't."""
    bits = len(table_).bit_length() + 2
    at = keys.view(np.uint64) >> np.uint64(64 - bits)
    return (table_[(at >> np.uint64(3)).astype(np.int64)] << (at & np.uint64(7)).astype(np.uint8)) & 128 > 0


def _shared_entries(rows: DataFrame, percent: int) -> DataFrame:
    """Prefix n-grams that several different sets have: ``gram``, ``node``, ``size``, position ``at``.

    An n-gram of only two sets is left out if their sizes alone tell them apart.
    """
    often = rows.where("node IS NOT NULL").select(F.explode("prefix").alias("key")).groupBy("key").count().where("count > 1")
    held = shared(rows.sparkSession, member_bits(often))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["prefix"]
            grams = lists.flatten().to_numpy()
            lengths = np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), lengths)
            at = np.arange(len(grams)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            keep = np.flatnonzero(may_hold(held.value, grams))
            yield pa.RecordBatch.from_arrays([pa.array(grams[keep]), batch["node"].take(pa.array(row[keep])),
                                              batch["size"].take(pa.array(row[keep])), pa.array(at[keep])],
                                             ["gram", "node", "size", "at"])

    entries = stored(rows.where("node IS NOT NULL").select("node", "size", "prefix")
                     .mapInArrow(unfold, "gram long, node long, size long, at long").distinct())
    several = (entries.groupBy("gram").agg(F.count("node").alias("nodes"), F.min("size").alias("low"), F.max("size").alias("high"))
               .where(f"nodes > 2 OR nodes = 2 AND 100 * low >= {percent} * high"))
    return stored(entries.join(several.select("gram"), "gram"))


def _node_sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """The whole n-gram sets of the wanted nodes (``node``, ``doc_id`` of one document that has it).

    Ids only choose the texts to look at; a set is known by its own digest, so ids may repeat or be null.
    """
    hashed = F.xxhash64("doc_id").alias("key")
    held = shared(docs.sparkSession, member_bits(wanted.select(hashed)))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x for x in _sets(batch["text"].filter(pa.array(may_hold(held.value, batch["key"].to_numpy()))), n) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array([_node(x) for x in sets], pa.int64()),
                                              pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "grams"])

    return (docs.select("text", hashed).mapInArrow(collect, "node long, grams binary")
            .join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"])
            .withColumn("size", F.expr("octet_length(grams) div 8")))


def _tested(pairs: DataFrame, values: DataFrame, kind: type, shared: Callable[[np.ndarray, np.ndarray], int],
            percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that reach the threshold when ``shared`` gives the size of their intersection.

    ``values`` has an array of numbers for each node, as bytes, and its set size.
    """

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [(100 + percent) * int(shared(np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind)))
                    >= percent * both for x, y, both in zip(batch["x"], batch["y"], batch["both"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (values.toDF(node, value, f"size_{node}") for node, value in (("a", "x"), ("b", "y")))
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .select("a", "b", "x", "y", (F.col("size_a") + F.col("size_b")).alias("both")).mapInArrow(test, "a long, b long"))


def _most_shared(x: np.ndarray, y: np.ndarray) -> int:
    """Upper bound of an intersection from the sizes of both sets by hash range."""
    return np.minimum(x, y).sum()


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    return np.count_nonzero(x[np.searchsorted(x, y).clip(max=len(x) - 1)] == y)


def _fits(percent: int, a: str = "a", b: str = "b") -> Column:
    """Length and positional filter for two nodes with a common prefix n-gram.

    ``size``: set size; ``left``: n-grams from the common one to the end of the rare-first order.
    If it is the first common one, the sets share no more than the shorter of these rests.  For two
    components, ``size`` is the smallest set, ``most`` the largest, and ``left`` the longest rest.
    """
    return F.expr(f"100 * most_{a} >= {percent} * size_{b} AND 100 * most_{b} >= {percent} * size_{a} "
                  f"AND {100 + percent} * least(left_{a}, left_{b}) >= {percent} * (size_{a} + size_{b})")


def _side(rows: DataFrame, name: str) -> DataFrame:
    """Rows with every column but ``gram`` named for one side of a join."""
    return rows.select("gram", *[F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "gram"])


def _matches_across(entries: DataFrame, across: DataFrame, percent: int) -> DataFrame:
    """Nodes of different components with a common prefix n-gram that passes the length and positional filters.

    ``across`` tells which components to compare for which n-gram, the one with fewer nodes first, and how many
    pairs (``ways``) that makes.  Most are few, and such a pair may come once for each common n-gram.
    """
    either = across.select("gram", F.explode(F.array("label_a", "label_b")).alias("label")).distinct()
    chosen = stored(entries.join(either, ["gram", "label"], "left_semi"))
    few = (across.where(F.col("ways") <= CROWDED).join(_side(chosen, "a"), ["gram", "label_a"])
           .join(_side(chosen, "b"), ["gram", "label_b"]))
    crowded = _first_matches(entries, chosen, across.where(F.col("ways") > CROWDED), percent)
    return few.where(_fits(percent)).select("node_a", "node_b").union(crowded.where(_fits(percent)).select("node_a", "node_b"))


def _first_matches(entries: DataFrame, chosen: DataFrame, across: DataFrame, percent: int) -> DataFrame:
    """Matches between components with many nodes, each pair once.

    A pair is made at the first n-gram that both nodes have, the only one at which the positional filter has to let
    it through.  Counting the common ones up to the last in both prefixes bounds the intersection more closely: they
    and the shorter rest after it are all that the sets can share.  For this every node brings all its prefix n-grams
    along, which is worth its size only where large components meet.
    """
    either = across.select("gram", F.explode(F.array("label_a", "label_b")).alias("label")).distinct()
    chosen = stored(chosen.join(either, ["gram", "label"], "left_semi"))
    rarest_first = F.array_sort(F.collect_list(F.struct((-F.col("left")).alias("rest"), "gram")))
    orders = entries.join(chosen.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        rarest_first["gram"].alias("grams"), rarest_first["rest"].alias("rests"))
    chosen = stored(chosen.join(orders, "node"))
    left, right = (across.join(_side(chosen, "a"), ["gram", "label_a"]), _side(chosen, "b"))
    common = F.array_intersect("grams_a", "grams_b")
    rests = [-F.element_at(f"rests_{k}", F.array_position(f"grams_{k}", F.element_at(common, -1)).cast("int")) for k in "ab"]
    enough = (100 + percent) * (F.size(common) - 1 + F.least(*rests)) >= percent * (F.col("size_a") + F.col("size_b"))
    return left.alias("l").join(right.alias("r"), (F.col("l.gram") == F.col("r.gram")) & (F.col("l.label_b") == F.col("r.label_b"))
                                & (F.col("l.gram") == common[0]) & enough)


def _pairs(matches: DataFrame) -> DataFrame:
    return matches.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (``a``, ``b``): ``node`` and ``label``, its smallest node.

    Each round takes the smallest label around every node and then that label's own label, so long
    chains shrink fast.
    """
    both = stored(links.union(links.select("b", "a")).toDF("node", "other").distinct())
    labels = stored(both.groupBy("node").agg(F.min("other").alias("label")).withColumn("label", F.least("node", "label")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("other"), "label"), "other").select("node", "label")
                .union(labels).groupBy("node").agg(F.min("label").alias("label")))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        old = labels.withColumnRenamed("label", "old")
        new = stored(near.join(jump, "label").select("node", F.least("label", "next").alias("label")).join(old, "node"))
        labels = new.select("node", "label")
        if new.where("label <> old").isEmpty():
            return labels


def duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word ``n``-grams have a Jaccard similarity of ``percent`` or more.

    Columns: ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest id that links
    lead to.  Words are lower-cased (A-Z) and split at ASCII white space; a text of fewer than ``n``
    words is one n-gram.  Null and blank texts have size 0 and link with nothing.  Repeated rows stay,
    and rows that share an id are texts of their own.  A row with a null id can link others but
    names no group.  Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(profiles(docs, n, percent))
    nodes = stored(rows.where("node IS NOT NULL").groupBy("node")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("ranges").alias("ranges"), F.first("size").alias("size")))
    entries = _shared_entries(rows, percent).selectExpr("gram", "node", "size", "size AS most", "size - at AS left")

    def similar(pairs: DataFrame) -> DataFrame:
        ranges = stored(nodes.select("node", "ranges", "size").join(_ends(pairs), "node"))
        likely = stored(_tested(pairs, ranges, np.uint32, _most_shared, percent))
        wanted = stored(nodes.select("node", "doc_id").join(_ends(likely), "node"))
        return stored(_tested(likely, stored(_node_sets(docs, wanted, n)), np.uint64, _shared, percent))

    links = labels = tried = None
    for turn in range(HUB_ROUNDS + 1):
        known = entries.withColumn("label", F.col("node")) if labels is None else stored(
            entries.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")))
        if turn < HUB_ROUNDS:
            # one hub for as many n-grams as possible makes few pairs; later on, each n-gram has a hub of its own
            place = F.xxhash64("node", "gram", F.lit(turn)) if turn else F.col("node")
            hubs = (known.groupBy("gram").agg(F.min_by(F.struct(*known.drop("gram").columns), place).alias("hub"))
                    .select("gram", "hub.*"))
            matches = _side(known, "a").join(_side(hubs, "b"), "gram").where(_fits(percent) & F.expr("label_a <> label_b"))
        else:
            parts = known.groupBy("gram", "label").agg(F.min("size").alias("size"), F.max("most").alias("most"),
                                                       F.max("left").alias("left"), F.count("node").alias("nodes"))
            fewer = [F.when(F.col("nodes_a") <= F.col("nodes_b"), F.col(x)).otherwise(F.col(y)).alias(x)
                     for x, y in (("label_a", "label_b"), ("label_b", "label_a"))]
            across = (_side(parts, "a").join(_side(parts, "b"), "gram").where(_fits(percent) & F.expr("label_a < label_b"))
                      .select("gram", *fewer, F.expr("nodes_a * nodes_b AS ways")))
            matches = _matches_across(known, stored(across), percent)
        pairs = _pairs(matches)
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        tried = pairs if tried is None else tried.union(pairs)
        found = similar(pairs)
        links = found if links is None else links.union(found)
        labels = components(links)

    named = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    groups = stored(named.join(smallest, "label").select("node", "component_id"))
    return (rows.join(groups, "node", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    All columns are kept.  Documents without words are groups of their own, and rows with a null id
    always stay.  Of several rows with the id that names a group, the one with the first text stays.
    """
    ids = stored(duplicate_groups(docs, n, percent, id_col, text_col).where("doc_id IS NOT NULL")
                 .groupBy(F.col("doc_id").alias("kept id"))
                 .agg(F.count("*").alias("n"), F.max(F.col("doc_id") == F.col("component_id")).alias("first")))
    same = F.col(id_col) == F.col("kept id")
    repeated = ids.where("first AND n > 1")
    kept = docs.join(ids.where("NOT first OR n > 1"), same, "left_anti")
    if repeated.isEmpty():
        return kept
    rows = docs.join(repeated, same, "left_semi").select(F.struct(*docs.columns).alias("row"))
    order = W.partitionBy(F.col("row")[id_col]).orderBy(F.col("row")[text_col].asc_nulls_last(), F.xxhash64("row"))
    return kept.union(rows.withColumn("n", F.row_number().over(order)).where("n = 1").select("row.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word sequences."""
    return duplicate_groups(table(spark, tables_dir, "documents"), n=4, percent=85)
