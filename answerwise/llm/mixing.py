"""Mixing sources to target weights with hash-threshold histograms.

Every source gets a word budget from its weight.  A document's place in its
source's draw is a hash of the document, so taking part of a source means
keeping hashes below a threshold.  The threshold comes from histograms: sum
the words of each source by hash bucket, find the bucket in which the budget
runs out, and split only that bucket again.  No rows are sorted, a rerun draws
the same documents, and a smaller budget draws a subset of a larger one's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from answerwise.llm.storage import stored, table

#: Words end at ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash bits that each histogram resolves, and the number of histograms: 2^36 steps in all.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw_hash(doc_id: Column, text: Column) -> Column:
    """A document's place in the draw, from 0 to 2^36 - 1.

    Exact copies under one id share a place and are taken together.
    """
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Word budget of each source.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in code-point order,
    null last, take the ``weights`` in turn and share ``share`` times all words.  A source stops at
    ``most`` times its own words; what it can't use is shared out again by weight.  The windows
    below run over one row per source, never over documents.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    every = W.partitionBy()
    # capped first: the sources with the least room for their weight
    order = W.orderBy("room", F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    level = (share * F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(every))
            .withColumn("weights", F.sum("weight").over(every))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level")))
                        .over(every)["level"])
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def draw_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies and hash threshold of each source.

    ``sized`` has ``source``, ``size`` and ``place`` per document.  The result adds to ``targets``
    ``whole`` (copies every document gets) and ``below`` (documents placed below it get one more).
    Documents that share the last resolved place are taken together when that comes nearer to the
    budget than leaving them out.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("whole", whole.cast("long"))
            .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("edge", F.lit(0).cast("long")).withColumn("held", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        plan = stored(plan)
        rest = BITS * (LEVELS - level)
        edges = plan.select(F.col("source").alias("of"), "edge")
        histogram = (sized.join(edges, F.col("source").eqNullSafe(F.col("of")))
                     .where(F.shiftright("place", rest + BITS) == F.col("edge"))
                     .groupBy("source", F.shiftright("place", rest).alias("bucket"))
                     .agg(F.sum("size").alias("words")))
        running = W.partitionBy("source").orderBy("bucket")
        cut = (histogram.withColumn("upto", F.sum("words").over(running))
               .join(plan.select(F.col("source").alias("of"), "left"), F.col("source").eqNullSafe(F.col("of")))
               .where(F.col("upto") > F.col("left"))
               .groupBy(F.col("source").alias("of"))
               .agg(F.min("bucket").alias("bucket"), F.min_by("words", "bucket").alias("words"),
                    F.min_by("upto", "bucket").alias("upto")))
        spent = F.coalesce(F.col("upto") - F.col("words"), F.lit(0))
        plan = (plan.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
                .select("source", "source_size", "target", "whole", (F.col("left") - spent).alias("left"),
                        F.coalesce("bucket", F.shiftleft("edge", BITS)).alias("edge"),
                        F.coalesce("words", F.lit(0)).alias("held")))
    nearer = (F.col("held") > 0) & (2 * F.col("left") >= F.col("held"))
    return plan.select("source", "source_size", "target", "whole",
                       (F.col("edge") + nearer.cast("long")).alias("below"))


def copies(plan_whole: Column, below: Column, place: Column) -> Column:
    """How often the mix takes a document."""
    return plan_whole + (place < below).cast("long")


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             ) -> tuple[DataFrame, DataFrame]:
    """Size every document and plan the draw.

    Returns the sized documents (``doc_id``, ``source``, ``size``, ``place``) and the plan of each
    source.  The text is read once.  Null and blank texts have size 0; null sources form a source of
    their own; other columns are not read.  An empty table gives an empty plan.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        draw_hash(F.col(id_col), F.col(text_col)).alias("place")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, stored(draw_plan(sized, source_targets(sizes, weights, share, most)))


def draw_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents that the mix takes, with ``repeats``, how often it takes each.

    All columns are kept; a column already named ``repeats`` is replaced.  Blank texts cost no words and
    are drawn like others.
    """
    _, plan = plan_mix(docs, weights, share, most, id_col, text_col, source_col)
    keep = [c for c in docs.columns if c != "repeats"]
    rows = docs.select(F.struct(*keep).alias("row"), F.col(source_col).alias("of"),
                       draw_hash(F.col(id_col), F.col(text_col)).alias("place"))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("row.*", copies(F.col("whole"), F.col("below"), F.col("place")).alias("repeats"))
            .where("repeats > 0"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (the source's budget) and ``taken``
    (words taken, repeats counted).
    """
    sized, plan = plan_mix(table(spark, tables_dir, "documents"))
    plan = plan.withColumnRenamed("source", "of")
    taken = F.col("size") * copies(F.col("whole"), F.col("below"), F.col("place"))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", taken.alias("taken")))
