"""Personal data and secrets in texts: generated candidates, boosted trees, calibrated thresholds.

Patterns with fixed checks (:data:`PATTERNS`) find e-mail addresses, IP addresses, payment cards and
phone numbers.  Two broader generators propose further, overlapping spans: number-like runs and long
mixed tokens.  Boosted trees judge those by their format and by the text around them; they learn from
the corpus itself, where fixed checks label the clear cases.  The score above which a candidate is
redacted is set on all candidates for a wanted precision.

Everything is a DataFrame expression.  The trees are fitted by MLlib and turned into one SQL
expression, so scoring a document needs no join.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.llm.storage import stored, table

#: Leftmost non-overlapping matches are tested, in this order of kinds.  Possessive parts and the
#: anchors in front only save time on long runs; they match the same spans.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: High-recall generators of further candidates.
GENERATORS = {
    "number": r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
#: Words that announce personal data, with no other number between, or a secret.
NUMBER_CUES = (r"(?i)\b(?:phone|tel|telephone|mobile|cell|fax|call|card|visa|account|iban|ssn|social security|passport)\b"
               r"[^0-9]{0,16}$")
#: Dates look like numbers but are none.
DATE = r"^\(?(?:(?:19|20)[0-9]{2}([.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([.-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])"
SECRET_CUES = r"(?i)(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth)"
#: Characters of context on the left that a candidate's features see.
CONTEXT = 32
#: Distinct candidates that the trees are fitted on, about and at most.
TRAINING_ROWS = 20_000
#: Steps of a score, so that the scores of all candidates fit in a small table.
SCORE_STEPS = 1000
PRECISION = 0.98


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    def add(total: Column, k: Column) -> Column:
        d = F.substring(digits, -k, F.lit(1)).cast("int")
        twice = d * 2 - F.when(d > 4, 9).otherwise(0)
        return total + F.when(k % 2 == 0, twice).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(IP_PARTS)
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _running(steps: Column, start: Column) -> Column:
    """Start and running totals of an array."""
    return F.aggregate(steps, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))


def _ends(steps: Column) -> Column:
    """Running totals of a non-empty array, in blocks so that long arrays aren't copied per element."""
    block = F.ceil(F.sqrt(F.size(steps))).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), ((F.size(steps) - 1) / block).cast("int")),
                         lambda k: F.slice(steps, k * block + 1, block))
    starts = _running(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, m: n + m)), F.lit(0))
    return F.flatten(F.transform(blocks, lambda b, k: F.slice(_running(b, F.get(starts, k)), F.lit(2), F.size(b))))


def _located(text: Column, kind: str, pattern: str) -> Column:
    """Spans of the matches in the column ``kind``, with the text just before and after each."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
        F.length(g).alias("size"), F.right(g, F.lit(CONTEXT)).alias("before"), F.left(g, F.lit(2)).alias("after")))
    return F.when(F.size(kind) > 0, gaps)


def _spans(kind: str) -> Column:
    values, gaps = F.col(kind), F.col(f"{kind}_gaps")
    ends = F.col(f"{kind}_ends")
    each = F.transform(values, lambda v, k: F.struct(
        F.lit(kind).alias("kind"), (F.get(ends, k) - F.length(v)).alias("start"), F.get(ends, k).alias("end"),
        v.alias("value"), F.get(gaps, k)["before"].alias("before"), F.get(gaps, k + 1)["after"].alias("after")))
    return F.when(F.size(values) > 0, each).otherwise(F.array().cast(
        "array<struct<kind: string, start: int, end: int, value: string, before: string, after: string>>"))


def _features(c: Column) -> Column:
    """Format and context of a candidate."""
    value, before = c["value"], c["before"]
    digits, letters = F.length(_digits(value)), F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    flags = [
        c["kind"] == "secret", F.startswith(value, F.lit("+")), value.rlike("^[0-9a-fA-F]+$"), value.rlike("[a-z]{5}"),
        before.rlike(r"[\"'`]$"), before.rlike(r"[:=]\s*[\"'`]?$"), before.rlike(NUMBER_CUES),
        before.rlike(SECRET_CUES), c["after"].rlike(r"^[\"'`]"), value.rlike("[()]"), value.rlike("[/_=]"),
        value.rlike(DATE),
    ]
    numbers = [F.length(value), digits, letters, F.length(value) - digits - letters, digits / F.length(value),
               F.size(F.array_distinct(F.split(value, "")))]
    return F.array(*[x.cast("double") for x in [*flags, *numbers]])


def _label(c: Column) -> Column:
    """1 for candidates that the words before them announce and whose format fits, else 0."""
    value, before = c["value"], c["before"]
    number = before.rlike(NUMBER_CUES) & F.length(_digits(value)).between(7, 19) & ~value.rlike(DATE)
    assigned = before.rlike(SECRET_CUES + r"[\w-]*\s*[:=]\s*[\"'`]?$") & value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(c["kind"] == "secret", assigned).otherwise(number).cast("double")


def scan(rows: DataFrame) -> DataFrame:
    """Find spans in the column ``text``; the other column, ``row``, holds whatever goes along.

    Adds ``base`` (spans that passed the fixed checks, by kind and start) and ``candidates`` (further
    spans beside these, with features and label).  A null text has no spans.
    """
    patterns = PATTERNS | GENERATORS
    text = F.coalesce("text", F.lit(""))
    found = rows.select("row", "text", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k)
                                         for k, p in patterns.items()])
    found = found.select("*", *[_located(text, k, p).alias(f"{k}_gaps") for k, p in patterns.items()])
    found = found.select("*", *[
        F.when(F.size(k) > 0, _ends(F.zip_with(k, f"{k}_gaps", lambda v, g: F.length(v) + g["size"])))
        .alias(f"{k}_ends") for k in patterns])
    base = F.concat(*[_confirmed(k) for k in PATTERNS])
    found = found.select("row", "text", F.transform(base, _place).alias("base"),
                         F.concat(*[_spans(k) for k in GENERATORS]).alias("more"))
    free = F.filter("more", lambda c: ~F.exists("base", lambda b: _overlaps(b, c)))
    more = F.transform(free, lambda c: F.struct(
        _place(c).alias("span"), _features(c).alias("features"), _label(c).alias("label"),
        F.xxhash64(c["value"], c["before"], c["after"]).alias("key")))
    return found.select("row", "text", "base", more.alias("candidates"))


def _confirmed(kind: str) -> Column:
    return F.filter(_spans(kind), lambda s: _valid(kind, s["value"]))


def _place(c: Column) -> Column:
    return F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))


def _tree(node, features: Column) -> Column:
    """A fitted tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(F.get(features, F.lit(split.featureIndex())) <= float(split.threshold()),
                   _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features)))


def _threshold(scores: list[tuple[int, float, int]], precision: float) -> float:
    """Lowest score from which on a share ``precision`` of the labels is 1; infinite if there is none.

    ``scores`` has each score once, with the sum and the number of its labels.
    """
    right, seen, best = 0.0, 0, math.inf
    for score, labels, n in sorted(scores, reverse=True):
        right, seen = right + labels, seen + n
        if right >= precision * seen:
            best = score
    return best


def _training_sample(candidates: DataFrame, most: int) -> DataFrame:
    """About ``most`` distinct candidates at most, with equal room for each generator and label.

    They are drawn by hash, so reruns agree.  Copies of a text add nothing.
    """
    sizes = candidates.select("kind", "label", "key").distinct().groupBy("kind", "label").count().collect()
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30))
    chosen = [(F.col("kind") == r["kind"]) & (F.col("label") == r["label"])
              & (draw < int(min(1.0, most / len(sizes) / r["count"]) * (1 << 30))) for r in sizes]
    return candidates.where(reduce(Column.__or__, chosen, F.lit(False))).distinct()


def fit_judge(scanned: DataFrame, training_rows: int = TRAINING_ROWS, precision: float = PRECISION,
              ) -> Callable[[Column], Column]:
    """Boosted trees from about ``training_rows`` distinct candidates, thresholds from all candidates.

    Returns a condition on a candidate that is true if it should be redacted.  Each generator's
    threshold is the lowest score from which on a share ``precision`` of its candidates is labelled 1.
    Unless candidates of both labels exist there is nothing to learn, and none is redacted.
    """
    candidates = scanned.select(F.explode("candidates").alias("c")).select("c.span.kind", "c.features", "c.label", "c.key")
    drawn = stored(_training_sample(candidates, training_rows))
    if drawn.select("label").distinct().count() < 2:
        return lambda c: F.lit(False)
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=7, labelCol="label", featuresCol="vector").fit(
        drawn.select("label", array_to_vector("features").alias("vector")))
    trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]

    def score(features: Column) -> Column:
        total = reduce(Column.__add__, [F.lit(float(w)) * _tree(root, features) for w, root in trees])
        return F.floor(total * SCORE_STEPS)

    scores: dict[str, list] = {kind: [] for kind in GENERATORS}
    for r in (candidates.select("kind", score(F.col("features")).alias("score"), "label").groupBy("kind", "score")
              .agg(F.sum("label").alias("labels"), F.count("*").alias("n")).collect()):
        scores[r["kind"]].append((r["score"], r["labels"], r["n"]))
    least = {kind: _threshold(x, precision) for kind, x in scores.items()}
    return lambda c: reduce(Column.__or__, [
        (c["span"]["kind"] == kind) & (score(c["features"]) >= least[kind]) for kind in GENERATORS])


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def judged(scanned: DataFrame, redact: Callable[[Column], Column]) -> DataFrame:
    """Replace ``candidates`` by ``spans``: the base spans and the chosen candidates."""
    chosen = F.transform(F.filter("candidates", redact), lambda c: c["span"])
    return scanned.select("row", "text", "base", F.concat("base", chosen).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans count as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, s: Column) -> Column:
        piece = F.concat(done["text"], F.substr(text, done["at"] + 1, s["start"] - done["at"]),
                         F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], piece).otherwise(done["text"]).alias("text"))

    by_start = F.array_sort(spans, lambda a, b: F.coalesce(F.nullif(a["start"] - b["start"], F.lit(0)), b["end"] - a["end"]))
    whole = F.aggregate(by_start, start, add, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact_documents(docs: DataFrame, text_col: str = "text", size_col: str = "n_chars",
                     training_rows: int = TRAINING_ROWS, precision: float = PRECISION) -> DataFrame:
    """Replace personal data and secrets in every document.

    All rows and columns are kept; null texts stay null.  ``size_col``, where there is one, follows
    the new text.  An empty table stays empty.
    """
    rest = [c for c in docs.columns if c != text_col]
    scanned = stored(scan(docs.select(F.struct(*rest, F.lit(0).alias("pii filler")).alias("row"),
                                      F.col(text_col).alias("text"))))
    clean = (judged(scanned, fit_judge(scanned, training_rows, precision))
             .withColumn("text", redacted(F.col("text"), F.col("spans"))))
    columns = {c: F.col("row")[c] for c in rest} | {text_col: F.col("text")}
    if size_col in rest:
        columns[size_col] = F.when(F.size("spans") > 0, F.length("text").cast(docs.schema[size_col].dataType)
                                   ).otherwise(columns[size_col])
    return clean.select(*[columns[c].alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data or secrets.

    Columns: ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, spans that passed the fixed
    checks; ``base_sha256``, a digest of these spans written as ``kind:start:end`` (code points, end
    exclusive) by kind and start; ``spans``, these and the spans that the trees add, written likewise.
    """
    docs = table(spark, tables_dir, "documents")
    scanned = stored(scan(docs.select(F.struct("doc_id").alias("row"), "text")).withColumn("text", F.lit(None).cast("string")))
    found = judged(scanned, fit_judge(scanned))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.concat(F.array(F.lit("")), kinds), k)) for k in PATTERNS]
    counts = [(F.size("base") + 1 - n).cast("long").alias(f"n_{k}") for k, n in zip(PATTERNS, counts)]
    return found.select("row.doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
