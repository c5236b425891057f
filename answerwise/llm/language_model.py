"""Scoring texts with an n-gram model kept in a log-frequency Bloom filter.

The filter stores no n-grams.  A count is quantised to a level on a log scale,
and an n-gram of level q is entered q times, once for each level up to q.  To
read a count back, the levels are probed from 1 on until one is missing.  That
takes a few bits for each level, at the price of a few percent of unseen n-grams
read as rare ones.  The filter grows with the corpus.  Workers hold one part of it
at a time and look up the n-grams of many texts in each.

The probability of a word mixes its share after the word before it with its
share in the corpus.  Beside the model's score stands a base score from exact
counts of single words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.llm.storage import stored, table
from answerwise.llm.words import hash_words, mix, ngram_hashes, text_chunks, word_hash

#: Ratio of neighbouring count levels.
BASE = 1.5
#: Bytes in a segment of the filter; all probes for an n-gram fall in one segment.
SEGMENT = 1 << 15
BITS_PER_ENTRY, PROBES = 10, 5
#: Largest part of the filter that a worker holds at a time.
PART_BYTES = 256 << 20
#: Tokens whose n-grams are looked up together when the filter has several parts, so that each part
#: is loaded once for many texts.
TOKENS_HELD = 1 << 22
#: Words whose exact counts every worker holds (16 bytes each); the others are joined.
COMMON_WORDS = 1 << 20
#: Weight of the word before in a probability.
PAIR_WEIGHT = 0.3
#: The token that ends every text; no word has this hash.
END = word_hash("\n")


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of a chunk of texts with an end after each text, and the text boundaries."""
    words, bounds = hash_words(data, bounds)
    out = np.full(len(words) + len(bounds) - 1, END, np.uint64)
    out[np.arange(len(words)) + np.searchsorted(bounds, np.arange(len(words)), side="right") - 1] = words
    return out, bounds + np.arange(len(bounds))


def _pairs(words: np.ndarray) -> np.ndarray:
    """Each token with the one before; the first follows an end."""
    return ngram_hashes(np.concatenate([np.array([END], np.uint64), words]), 2)


def gram_counts(texts: DataFrame) -> DataFrame:
    """Counts of single tokens (``size`` 1) and of pairs (``size`` 2) over all texts: ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_chunks(batch[0]):
                words, _ = tokens(data, bounds)
                for size, grams in ((1, words), (2, _pairs(words))):
                    grams, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), size, np.int8)), pa.array(grams.view(np.int64)), pa.array(n)],
                        ["size", "gram", "n"])

    return texts.mapInArrow(count, "size byte, gram long, n long").groupBy("size", "gram").agg(F.sum("n").alias("n"))


def level(n: Column) -> Column:
    return F.floor(F.log(BASE, n) + 1e-9).cast("int") + 1


@dataclass
class CountFilter:
    """Quantised counts by n-gram hash."""

    parts: list[Broadcast]                            # one row of bytes per segment, ``size`` rows in each part
    size: int
    segments: int
    values: np.ndarray                                # mean count of each level, 0 first

    def counts(self, grams: np.ndarray) -> np.ndarray:
        found = np.zeros(len(grams), np.int32)
        rows = segment(grams, self.segments).astype(np.int64)
        for k, part in enumerate(self.parts):
            left = np.flatnonzero(rows // self.size == k) if len(self.parts) > 1 else np.arange(len(grams))
            if not len(left):
                continue
            bits = _loaded(part) if len(self.parts) > 1 else part.value
            for q in range(1, len(self.values)):
                left = left[_probe(bits, rows[left] - k * self.size, grams[left], q)]
                if not len(left):
                    break
                found[left] = q
            del bits
        return self.values[found]


def _loaded(part: Broadcast) -> np.ndarray:
    """The value of a broadcast, which does not stay in memory as ``part.value`` would.

    With encrypted broadcasts Spark has loaded the value before.
    """
    path = getattr(part, "_path", None)
    return part.value if path is None else part.load_from_path(path)


def segment(grams: np.ndarray, segments: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)


def _places(grams: np.ndarray, q: int) -> Iterator[np.ndarray]:
    """Bit positions in a segment for an n-gram's level."""
    h = mix(grams + np.uint64(q * 0x9E3779B97F4A7C15 % 2**64))
    step = (h >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield ((h + np.uint64(k) * step) & np.uint64(SEGMENT * 8 - 1)).astype(np.int64)


def _probe(bits: np.ndarray, rows: np.ndarray, grams: np.ndarray, q: int) -> np.ndarray:
    """Which n-grams reach level ``q``; ``rows`` has the segment of each."""
    rows = rows * SEGMENT
    flat, inside = bits.reshape(-1), np.arange(len(grams))
    for place in _places(grams, q):
        at = place[inside]
        inside = inside[(flat[rows[inside] + (at >> 3)] >> (at & 7).astype(np.uint8)) & 1 == 1]
    hit = np.zeros(len(grams), bool)
    hit[inside] = True
    return hit


def build_filter(counts: DataFrame, part_bytes: int = PART_BYTES) -> CountFilter:
    """Enter all single tokens and pairs."""
    levels = counts.select("gram", level(F.col("n")).alias("q"))
    sizes = {r["q"]: r["n"] for r in levels.groupBy("q").agg(F.count("*").alias("n")).collect()}
    top = max(sizes, default=0)
    segments = sum(q * n for q, n in sizes.items()) * BITS_PER_ENTRY // 8 // SEGMENT + 1
    size = min(max(part_bytes // SEGMENT, 1), segments)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            grams, q = batch["gram"].to_numpy().view(np.uint64), batch["q"].to_numpy()
            for k in range(1, int(q.max(initial=0)) + 1):
                some = grams[q >= k]
                rows = segment(some, segments).astype(np.int64)
                order = np.argsort(rows, kind="stable")
                some, rows = some[order], rows[order]
                places = np.stack(list(_places(some, k)), axis=1)
                cuts = np.flatnonzero(np.diff(rows, prepend=-1))
                for a, b in zip(cuts, [*cuts[1:], len(rows)]):
                    part = parts.setdefault(int(rows[a]), np.zeros(SEGMENT, np.uint8))
                    at = places[a:b].ravel()
                    np.bitwise_or.at(part, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
        for k, part in parts.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([part.tobytes()], pa.binary())],
                                             ["part", "bits"])

    # the same segment as segment(), for the shuffle
    part = F.shiftrightunsigned(F.shiftrightunsigned("gram", 32) * segments, 32)
    # by range, so that each part of the filter is read from few files
    filled = stored(levels.select("gram", "q", part.alias("part")).repartitionByRange("part").select("gram", "q")
                    .mapInArrow(fill, "part long, bits binary"))
    parts = []
    for first in range(0, segments, size):
        bits = np.zeros((min(size, segments - first), SEGMENT), np.uint8)
        for row in filled.where(F.col("part").between(first, first + len(bits) - 1)).toLocalIterator():
            bits[row["part"] - first] = np.frombuffer(row["bits"], np.uint8)
        parts.append(counts.sparkSession.sparkContext.broadcast(bits))
    edge = [math.ceil(BASE ** q - 1e-9) for q in range(top + 1)]
    return CountFilter(parts, size, segments, np.array([0.0, *((a + b - 1) / 2 for a, b in zip(edge, edge[1:]))]))


def common_counts(words: DataFrame, most: int = COMMON_WORDS) -> tuple[int, np.ndarray, np.ndarray]:
    """The most frequent words, at most ``most``: least count, sorted hashes, exact counts."""
    step = F.floor(F.log2("n") * 8)
    left, least = most, math.inf
    for r in sorted(words.groupBy(step.alias("k")).agg(F.count("*").alias("words"), F.min("n").alias("n")).collect(),
                    key=lambda r: -r["k"]):
        left -= r["words"]
        if left < 0:
            break
        least = r["n"]
    rows = words.where(F.col("n") >= least).select("gram", "n").toArrow()
    grams, n = rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(grams)
    return least, grams[order], n[order]


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[tuple]]:
    """Runs of texts in groups of at least ``size`` tokens: rows, tokens, boundaries, distinct tokens and their places."""
    group, held = [], 0
    for batch in batches:
        for first, end, data, bounds in text_chunks(batch["text"]):
            grams, bounds = tokens(data, bounds)
            group.append((batch.select(["doc_id", "held_out"]).slice(first, end - first), grams, bounds,
                          *np.unique(grams, return_inverse=True)))
            held += len(grams)
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                part_bytes: int = PART_BYTES, common_words: int = COMMON_WORDS, pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """Learn from the documents for which ``training`` holds, then score all.

    Words are lower-cased (A-Z) and split at ASCII white space; an end follows each text.  Columns:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words with add-one smoothing, from exact counts) and
    ``score`` (log10 probability by the model).  Null and empty texts are one end.  A null ``training``
    counts as training.  Repeated rows are scored one by one; other columns are not read.  With no
    training text every token is unknown.
    """
    spark = docs.sparkSession
    learns = F.coalesce(training, F.lit(True))
    counts = stored(gram_counts(docs.where(learns).select(F.col(text_col).alias("text"))))
    words = counts.where("size = 1").select("gram", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    log_all = math.log10(total + distinct + 1)
    _, common, common_n = common_counts(words, common_words)
    model = build_filter(counts, part_bytes)
    shared = spark.sparkContext.broadcast((common, np.log10(common_n + 1.0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        for group in _groups(batches, TOKENS_HELD if len(model.parts) > 1 else 1):
            asked = [np.array([END], np.uint64)]
            for _, grams, _, unique, _ in group:
                asked += [unique, _pairs(grams)]
            (end_n,), *found = np.split(model.counts(np.concatenate(asked)), np.cumsum([len(x) for x in asked])[:-1])
            for (batch, grams, bounds, unique, inverse), n, pair_n in zip(group, found[::2], found[1::2]):
                at = np.searchsorted(known, unique).clip(max=max(len(known) - 1, 0))
                held = known[at] == unique if len(known) else np.zeros(len(unique), bool)
                sums = np.where(held, logs[at], 0.0)[inverse] if len(known) else np.zeros(len(grams))
                alone = ((n + 1) / (total + distinct + 1))[inverse]
                before = np.concatenate([[end_n], n[inverse][:-1]])
                share = np.minimum(pair_n / np.maximum(before, 1), 1.0)
                logp = np.log10(np.where(before > 0, pair_weight * share + (1 - pair_weight) * alone, alone))
                heads, held = bounds[:-1], held[inverse]
                rare = np.flatnonzero(~held)
                cuts = np.searchsorted(rare, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["held_out"], pa.array(np.diff(bounds)),
                     pa.array(np.add.reduceat(held.astype(np.int64), heads)), pa.array(np.add.reduceat(sums, heads)),
                     pa.array(np.add.reduceat(logp, heads)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(grams[rare].view(np.int64)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare"])

    rows = docs.select(F.col(id_col).alias("doc_id"), (~learns).alias("held_out"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = stored(rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, logs double, "
                                         "score double, rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    rest = (rows.select("row", F.explode("rare").alias("gram")).join(words, "gram").groupBy("row")
            .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rest")))
    return rows.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * log_all).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them, chosen by a hash of the id."""
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(table(spark, tables_dir, "documents"), training)
