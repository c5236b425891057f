"""Finding benchmark passages in training texts with a suffix automaton.

The normalised benchmark items go into one generalised suffix automaton over
words.  Training texts stream through it: after each word the automaton knows
the longest run of words ending there that occurs in some item.  Runs that
cover a whole window of an item are hits.

Words the benchmark never uses can't be part of a run, so each batch is hashed
with NumPy first and only stretches of benchmark words long enough to hold a
window walk the automaton.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.llm.storage import shared, stored, table
from answerwise.llm.words import ALPHANUMERIC, hash_words, text_chunks

#: A word as it stands in the text, before lower-casing.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Words of one window.
WINDOW = 10
#: Item words in one automaton (about 300 bytes each in every worker); a larger benchmark is split
#: into several automata, each with its own pass over the texts.
BLOCK_WORDS = 500_000


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the items each window occurs in."""

    def __init__(self, items: Iterable[tuple[object, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        seen: dict[int, set] = {}
        whole: dict[int, list[tuple[int, object]]] = {}
        self.shortest = window
        items = [(item, [int(w) for w in words]) for item, words in items if len(words)]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        for item, words in items:
            state = 0
            for k, w in enumerate(words, 1):
                state = self.next[state][w]
                if k >= window:
                    seen.setdefault(self._holding(state, window), set()).add(item)
            if len(words) < window:
                whole.setdefault(state, []).append((len(words), item))
                self.shortest = min(self.shortest, len(words))
        self.seen = seen
        self.whole = whole
        self.words = np.array(sorted({w for _, words in items for w in words}), dtype=np.uint64)

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            known = self.next[last][w]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, w, known)
        new = self._state(self.length[last] + 1, {})
        while last != -1 and w not in self.next[last]:
            self.next[last][w] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
        else:
            known = self.next[last][w]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._split(last, w, known)
        return new

    def _state(self, length: int, edges: dict[int, int], link: int = 0) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, w: int, known: int) -> int:
        copy = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = copy
        while last != -1 and self.next[last].get(w) == known:
            self.next[last][w] = copy
            last = self.link[last]
        return copy

    def _holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def match(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Hit stretches (start, end) of a word sequence and the items whose windows occur in it."""
        state, run, spans, items = 0, 0, [], set()
        step, link, length, window = self.next, self.link, self.length, self.window
        for end, w in enumerate(words, 1):
            while state and w not in step[state]:
                state = link[state]
                run = length[state]
            state = step[state].get(w, 0)
            run = run + 1 if state else 0
            hit = 0
            if run >= window:
                hit = window
                items |= self.seen[self._holding(state, window)]
            if self.whole and run >= self.shortest:
                at, most = state, run
                while at > 0:
                    for size, item in self.whole.get(at, ()):
                        if size <= most:
                            items.add(item)
                            hit = max(hit, size)
                    at = link[at]
            if hit:
                start = end - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, items


def _stretches(known: np.ndarray, bounds: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Text number, start and end of every run of known words of at least ``least`` words."""
    if not len(known):
        return
    first = known.copy()
    first[1:] &= ~known[:-1]
    edges = bounds[:-1][bounds[:-1] < len(known)]
    first[edges] = known[edges]
    starts = np.flatnonzero(first)
    last = known.copy()
    last[:-1] &= ~known[1:]
    inner = bounds[1:][bounds[1:] > 0] - 1
    last[inner] = known[inner]
    ends = np.flatnonzero(last) + 1
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    rows = np.searchsorted(bounds, starts, side="right") - 1
    yield from zip(rows.tolist(), starts.tolist(), ends.tolist())


def _matches(texts: pa.Array, automaton: ItemAutomaton) -> tuple[list[int], list[list], list[list]]:
    sizes, spans, items = [], [], []
    for first, end, data, bounds in text_chunks(texts):
        words, bounds = hash_words(data, bounds, ALPHANUMERIC)
        sizes += np.diff(bounds).tolist()
        found: list[list] = [[] for _ in range(end - first)]
        held: list[set] = [set() for _ in range(end - first)]
        if len(automaton.words):
            at = np.searchsorted(automaton.words, words).clip(max=len(automaton.words) - 1)
            known = automaton.words[at] == words
            for row, start, stop in _stretches(known, bounds, automaton.shortest):
                hits, names = automaton.match(words[start:stop].tolist())
                offset = start - int(bounds[row])
                found[row] += [{"start": a + offset, "end": b + offset} for a, b in hits]
                held[row] |= names
        spans += found
        items += [sorted(x - {None}) for x in held]
    return sizes, spans, items


def _blocks(items: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list]:
    """Item ids with hashed words, in blocks of bounded size read one after the other."""
    block, size = [], 0
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    for row in rows.toLocalIterator():
        for _, _, data, bounds in text_chunks(pa.array([row["text"]], pa.string())):
            words, _ = hash_words(data, bounds, ALPHANUMERIC)
            if not len(words):
                continue
            if block and size + len(words) > block_words:
                yield block
                block, size = [], 0
            block.append((row["id"], words))
            size += len(words)
    yield block


def _scan(rows: DataFrame, items: DataFrame, finish: Callable[..., pa.RecordBatch], schema: object, window: int,
          text_col: str, item_id_col: str, item_text_col: str, block_words: int) -> DataFrame:
    """Find all items in every text, then turn each batch of rows into a result.

    ``finish`` gets the batch and, for each of its rows, the number of words, the hit stretches and the names of
    the items.  Items are taken in blocks; hits of earlier blocks travel with their row, so the result doesn't
    depend on the blocks.  Each further block costs one more pass over the texts.
    """
    columns, hits = rows.columns, "benchmark hits"
    kind = pa.struct([("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])
    with_hits = rows.withColumn(hits, F.lit(None).cast(
        "struct<spans: array<struct<start: int, end: int>>, items: array<string>>")).schema
    blocks = _blocks(items, item_id_col, item_text_col, block_words)
    block = next(blocks)
    while True:
        following = next(blocks, None)
        automaton = shared(rows.sparkSession, ItemAutomaton(block, window))

        def find(batches: Iterator[pa.RecordBatch], automaton=automaton, last=following is None) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, spans, names = _matches(batch[text_col], automaton.value)
                if hits in batch.schema.names:
                    earlier = batch[hits].to_pylist()
                    spans = [_merged(e["spans"] + new) for e, new in zip(earlier, spans)]
                    names = [sorted({*e["items"], *new}) for e, new in zip(earlier, names)]
                batch = batch.select(columns)
                if last:
                    yield finish(batch, sizes, spans, names)
                else:
                    found = pa.array([{"spans": x, "items": y} for x, y in zip(spans, names)], kind)
                    yield pa.RecordBatch.from_arrays([*batch.columns, found], [*columns, hits])

        if following is None:
            return rows.mapInArrow(find, schema)
        rows = stored(rows.mapInArrow(find, with_hits))
        block = following


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where benchmark items occur in each document.

    A window is ``window`` consecutive words of an item, or the whole item if it has fewer.  Returns
    one row per document: ``doc_id``, ``n_words``, ``spans`` (hit stretches as word numbers, end
    exclusive, merged and in order) and ``items`` (ids of the items with an occurring window, sorted
    as strings).  Null and empty texts have no words and no hits.  Items without words are never found;
    the words of an item with a null id count as hits but add nothing to ``items``.  Rows that share an
    id are texts of their own.  Other columns are not read.
    """
    schema = "doc_id {}, n_words long, spans array<struct<start: int, end: int>>, items array<string>"
    base = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def report(batch: pa.RecordBatch, sizes: list, spans: list, names: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(names, pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

    return _scan(base, items, report, schema.format(base.schema["doc_id"].dataType.simpleString()), window, "text",
                 item_id_col, item_text_col, block_words)


def remove_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5,
                     text_col: str = "text", size_col: str = "n_chars", item_id_col: str = "item_id",
                     item_text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut benchmark passages out of documents.

    Every stretch that repeats a window of an item is replaced by a line break.  A document of which
    more than ``max_coverage`` of the words are hits goes altogether.  Clean documents, null and empty
    texts stay as they are.  All columns are kept; ``size_col``, where there is one, follows the new text.
    The hits of all items are found in the original text before anything is cut.
    """
    def clean(batch: pa.RecordBatch, sizes: list, spans: list, names: list) -> pa.RecordBatch:
        texts = batch[text_col]
        covered = [sum(s["end"] - s["start"] for s in x) for x in spans]
        changed = {k: cut_words(texts[k].as_py(), x) for k, x in enumerate(spans)
                   if x and covered[k] <= max_coverage * sizes[k]}
        if not any(covered):
            return batch
        texts = pa.array([changed.get(k, t) for k, t in enumerate(texts)], texts.type)
        batch = batch.set_column(batch.schema.get_field_index(text_col), text_col, texts)
        if size_col in batch.schema.names:
            at = batch.schema.get_field_index(size_col)
            chars = [pa.scalar(len(changed[k])).cast(batch[at].type) if k in changed else v
                     for k, v in enumerate(batch[at])]
            batch = batch.set_column(at, size_col, pa.array(chars, batch[at].type))
        return batch.filter(pa.array([not c or k in changed for k, c in enumerate(covered)]))

    return _scan(docs, items, clean, docs.schema, window, text_col, item_id_col, item_text_col, block_words)


def _merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Stretches in order, those that touch as one."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and out[-1]["end"] >= span["start"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], span["end"])}
        else:
            out.append(span)
    return out


def cut_words(text: str, spans: list[dict[str, int]]) -> str:
    """Replace stretches of words (word numbers, end exclusive, in order) by a line break."""
    words = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for span in spans:
        parts.append(text[at:words[span["start"]][0]].rstrip())
        at = words[span["end"] - 1][1]
    parts.append(text[at:].lstrip(" "))
    return "\n".join(parts).strip()


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document.

    Columns: ``doc_id``, ``n_words``, ``n_hit`` (words inside a repeated passage), ``n_items`` (items
    found), ``items_sha256`` (digest of their ids, sorted as strings and joined by commas) and
    ``contaminated``.
    """
    hits = benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.size("spans") > 0).alias("contaminated"))
