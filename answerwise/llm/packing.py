"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are dealt to buckets, and each bucket packs its own by best-fit
decreasing.  Dual-feasible functions give a lower bound on the number of
sequences that any packing of the bucket needs.  A bucket that meets its bound
is certified and passes on only its emptiest sequence.  A bucket with a gap
keeps the sequences that are full to the last token and passes on the rest.
What is passed on is dealt anew, so documents of different buckets meet, and
packed again, until one bucket holds all that is left.

Only lengths and identifiers are shuffled for this, unless the caller asks for
more columns.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerwise.llm.storage import shared, stored, table
from answerwise.llm.words import text_chunks

CAPACITY = 2048
#: Byte-level rank file in the tokenizer folder, and the split pattern that belongs to it.
RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Closes every document.
END_ID = 0
#: Most tokens and most documents of one bucket.
BUCKET_TOKENS, BUCKET_ROWS = 1 << 23, 1 << 17
#: Times that documents are dealt anew before gaps are accepted.
ROUNDS = 6


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity``.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit numbers).  Every document ends with ``end_id``.  Of a document
    that is cut, all pieces but the first have ``capacity`` tokens.  Null and empty texts are just ``end_id``.
    Strings that name special tokens are ordinary text.  Repeated rows give repeated pieces.
    """
    with open(ranks_path, "rb") as file:                      # a vocabulary, so its size is fixed
        ranks = shared(docs.sparkSession, file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_ = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table_, special_tokens={})
        last = np.array([end_id], dtype="<u4")
        for batch in batches:
            texts = batch.column(1)
            for row, end, _, _ in text_chunks(texts):
                rows = []
                for doc, text in zip(batch.column(0)[row:end], texts[row:end].to_pylist()):
                    ids = np.concatenate([encoding.encode_to_numpy(text or "", disallowed_special=()), last])
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    rows += [(doc, piece, a, b - a, ids[a:b].tobytes()) for piece, (a, b) in
                             enumerate(zip(cuts, cuts[1:]))]
                docs_, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d.as_py() for d in docs_], batch.schema.field(0).type), pa.array(columns[0], pa.int32()),
                     pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, schema)


def fewest_sequences(counts: np.ndarray) -> int:
    """Lower bound on the sequences needed for ``counts[s]`` documents of each length ``s``.

    ``counts`` runs from 0 to the capacity.  A dual-feasible function changes lengths such that whatever
    fitted into a sequence still fits, so the changed total is a bound for the true lengths.  Two families are
    tried: one lifts lengths near the capacity and drops those below a limit, the other rounds to multiples of
    the capacity's k-th part.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1, dtype=np.int64)
    counts = counts.astype(np.int64)
    # lengths up to the limit drop out, lengths that leave no room for the limit count as the capacity
    upto = np.cumsum(counts)
    tokens = np.cumsum(counts * sizes)
    limits = np.arange(capacity // 2 + 1)
    middle = np.maximum(tokens[capacity - limits] - tokens[np.maximum(limits - 1, 0)], 0)
    best = -(-(middle + capacity * (upto[-1] - upto[capacity - limits])) // capacity)
    bound = int(best.max())
    for k in range(1, 33):
        scaled = sizes * (k + 1)
        parts = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)     # k * capacity in all
        bound = max(bound, -(-int((parts * counts).sum()) // (k * capacity)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence and offset of each document, longest first, and the room left in each sequence.

    Sequences are filed by the room they have left; the bits of ``some`` tell which rooms are not empty.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    filed: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0
    order = np.argsort(-lengths, kind="stable")
    for at, length in zip(order.tolist(), lengths[order].tolist()):
        fits = some >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            chosen = filed[free].pop()
            if not filed[free]:
                some ^= 1 << free
        else:
            free, chosen = capacity, len(room)
            room.append(capacity)
        sequence[at], offset[at] = chosen, capacity - free
        room[chosen] = free - length
        filed[free - length].append(chosen)
        some |= 1 << free - length
    return sequence, offset, room


def _pack_bucket(capacity: int, final: bool):
    def run(bucket: pa.Table) -> pa.Table:
        lengths = bucket.column("length").to_numpy()
        if lengths.max() > capacity:
            raise ValueError(f"a piece is longer than {capacity} tokens")
        sequence, offset, room = best_fit_decreasing(lengths, capacity)
        free = np.array(room)
        if final:
            kept = np.ones(len(free), bool)
        elif len(free) <= fewest_sequences(np.bincount(lengths, minlength=capacity + 1)):
            kept = np.ones(len(free), bool)
            kept[free.argmax()] = free.max() == 0
        else:
            kept = free == 0
        sequence_id = (bucket.column("bucket").to_numpy() << 20) + sequence
        return pa.table({"row": bucket.column("row"), "length": bucket.column("length"), "sequence_id": sequence_id,
                         "offset": offset, "kept": kept[sequence]})
    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length", bucket_tokens: int = BUCKET_TOKENS,
         bucket_rows: int = BUCKET_ROWS, rounds: int = ROUNDS) -> DataFrame:
    """Put every piece into a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` (any numbers) and ``offset`` (the piece's place in the sequence, without gaps from 0);
    columns of these names are replaced.  All rows are kept, repeated ones too.  Rows are dealt by their place
    in the table, so no value can crowd a bucket.  A length of null, 0 or less raises an error, and so does one
    above the capacity.
    """
    keep = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    length = F.when(F.col(length_col) > 0, F.col(length_col).cast("long"))
    rows = stored(pieces.select(F.struct(*keep).alias("row"),
                                F.coalesce(length, F.raise_error("a piece needs a length of 1 or more").cast("long"))
                                .alias("length")))
    whole = F.col("length") == capacity
    done = [rows.where(whole).select("row", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
                                     F.lit(0).cast("long").alias("offset"))]
    left = rows.where(~whole)
    for turn in range(1, rounds + 1):
        total = left.agg(F.count("length").alias("rows"), F.sum("length").alias("tokens")).first()
        if not total["rows"]:
            break
        buckets = max(-(-total["tokens"] // bucket_tokens), -(-total["rows"] // bucket_rows))
        final = buckets == 1 or turn == rounds
        dealt = left.select("row", "length", (F.monotonically_increasing_id() % buckets).alias("bucket"))
        schema = T.StructType([*left.schema.fields[:2], T.StructField("sequence_id", T.LongType()),
                               T.StructField("offset", T.LongType()), T.StructField("kept", T.BooleanType())])
        packed = stored(dealt.groupBy("bucket").applyInArrow(_pack_bucket(capacity, final), schema))
        done.append(packed.where("kept").select("row", (F.lit(turn << 56) + F.col("sequence_id")).alias("sequence_id"),
                                                "offset"))
        left = packed.where("not kept").select("row", "length")
    out = done[0]
    for part in done[1:]:
        out = out.unionAll(part)
    return out.select("row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token sequences themselves: ``sequence_id``, ``length`` and ``ids`` of packed pieces that carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts"))
            .select("sequence_id", "length",
                    F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens.

    ``tokenizer_dir`` holds the vocabulary; by default it is the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    pieces = token_pieces(table(spark, tables_dir, "documents"), ranks)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
