"""Language identification by Bayesian fusion of evidence.

The text gives the likelihood of each language by its letter triples.  Around
it stand weaker witnesses: the language that the markup declares, the suffix of
the address, and what else is published on the same host.  How far to trust
each of them is read off the corpus by grouped aggregation: how often texts of a
language come with a declared code or a suffix, and which languages a host
publishes.  Hosts with few pages lean on their domain, and domains on the corpus.

A text can also be in none of the known languages.  Its letter triples are then
rare in all of them, which lowers the probability of whichever comes first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.llm.storage import shared, stored, table
from answerwise.llm.urls import host_and_path
from answerwise.llm.words import text_chunks

#: Buckets for letter triples.
BUCKETS = 1 << 16
#: Triples that count at most: neighbouring triples repeat each other's evidence, so long texts would
#: otherwise claim certainty.
EVIDENCE = 200
#: Pages that a domain's languages weigh as for its hosts, and the corpus's for its domains.
PRIOR_PAGES = 20
#: Standard deviations by which a text's average triple may be rarer than a known language's usual one.
FOREIGN = 1.5
#: Share of texts expected to be in none of the known languages, before looking at them.
FOREIGN_SHARE = 0.001
#: Letters keep their byte, everything else is a gap.
_LETTERS = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32)


def _triples(data: np.ndarray) -> np.ndarray:
    """Bucket of the three letters that start at each byte; gaps in a row count as one kind of triple."""
    x = np.concatenate([_LETTERS[data], [32, 32]]).astype(np.uint32)
    code = x[:-2] * np.uint32(0x01000193) ^ x[1:-1] * np.uint32(0x85EBCA6B) ^ x[2:] * np.uint32(0xC2B2AE35)
    return (code ^ code >> np.uint32(15)) % np.uint32(BUCKETS)


def fit_letters(texts: DataFrame) -> dict[str, np.ndarray]:
    """Log probability of each letter triple by language, from all labelled texts (``text``, ``lang``).

    Rows with a null label or text are skipped.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch["lang"].to_pylist()
            for first, _, data, bounds in text_chunks(batch["text"]):
                triples = _triples(data)
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    total = totals.setdefault(labels[first + k], np.zeros(BUCKETS, np.int64))
                    total += np.bincount(triples[a:max(a, b - 2)], minlength=BUCKETS)
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([total])], ["lang", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, n in zip(batch["lang"].to_pylist(), batch["n"]):
                totals[lang] = totals.get(lang, 0) + n.values.to_numpy()
        for lang, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([total])], ["lang", "n"])

    kind = "lang string, n array<long>"
    counts = (texts.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").mapInArrow(count, kind)
              .repartition("lang").mapInArrow(add, kind))
    model = {}
    for row in counts.toLocalIterator():
        n = np.array(row["n"], np.float64) + 0.1
        model[row["lang"]] = np.log(n / n.sum()).astype(np.float32)
    return dict(sorted(model.items()))


def _familiar(model: dict[str, np.ndarray]) -> np.ndarray:
    """Log odds by letter triple that a text is in one of the known languages, whichever it is.

    All languages count alike, so texts of rare or several languages are as familiar as others.
    """
    shares = [np.exp(x.astype(np.float64)) for x in model.values()]
    least = min(x.min() for x in shares)
    seen = [x - x.min() for x in shares]          # without the smoothing, which outweighs short samples
    seen = [x / x.sum() for x in seen if x.any()]
    if not seen:
        return np.zeros(BUCKETS)
    logs = np.log(np.mean(seen, axis=0) + least)
    means = [x @ logs for x in seen]
    return logs - min(m - FOREIGN * math.sqrt(x @ (logs - m) ** 2) for x, m in zip(seen, means))


def _with_likelihoods(rows: DataFrame, model: dict[str, np.ndarray], field: str | None = None) -> DataFrame:
    """Add ``logs``, one log likelihood per language, and ``known``, the log odds that the text is in any.

    The text is the column ``text``, which is dropped, or a field of ``row``, so that it goes to the workers once.
    """
    held = shared(rows.sparkSession, [*model.values(), _familiar(model)])
    keep = [c for c in rows.columns if c != "text"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = np.zeros((len(batch), len(held.value)))
            for first, end, data, bounds in text_chunks(batch["text"] if field is None else batch["row"].field(field)):
                triples = _triples(data)
                heads, tails = bounds[:-1], np.maximum(bounds[1:] - 2, bounds[:-1])
                lettered = np.concatenate([[0], np.cumsum(_LETTERS[data] != 32)])
                used = lettered[tails] > lettered[heads]
                for k, table_ in enumerate(held.value):
                    sums = np.concatenate([[0.0], np.cumsum(table_[triples], dtype=np.float64)])
                    logs[first:end, k] = np.where(used, sums[tails] - sums[heads], 0.0)
                logs[first:end] *= np.minimum(1.0, EVIDENCE / np.maximum(tails - heads, 1))[:, None]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array(list(logs[:, :-1]), pa.list_(pa.float64())), pa.array(logs[:, -1] - math.log(FOREIGN_SHARE))],
                [*keep, "logs", "known"])

    schema = rows.select(*keep).withColumn("logs", F.array(F.lit(0.0))).withColumn("known", F.lit(0.0)).schema
    return rows.select(*keep, *(["text"] if field is None else [])).mapInArrow(judge, schema)


def _argmax(values: Column, names: Column) -> Column:
    return F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))


def _shares(rows: DataFrame, key: str, names: list[str]) -> DataFrame:
    """How many texts of each language stand behind every value of a column."""
    counts = [F.count_if(F.col("first") == name).cast("double") for name in names]
    return rows.groupBy(key).agg(F.array(*counts).alias(f"{key}_n"))


def _smoothed(counts: Column, above: Column) -> Column:
    """Shares of a host's or domain's texts, leaning on those one level up."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return F.zip_with(counts, above, lambda n, p: (n + PRIOR_PAGES * p) / (total + PRIOR_PAGES))


def identify(rows: DataFrame, model: dict[str, np.ndarray], field: str | None = None) -> DataFrame:
    """Most probable language of every row and its probability.

    ``rows`` has ``row`` (whatever goes along), ``text`` (or ``row`` has it under the name ``field``), and the evidence ``declared``, ``suffix``,
    ``host`` and ``domain``, each of which may be null and then says nothing.  Adds ``language``,
    ``probability`` and ``text_language`` (by the text alone, null without letters and for texts in
    none of the languages).  ``language`` is always a known one; for texts in none its probability is
    near 0.  Repeated rows stay.  Without a labelled text to learn from, all three are null.
    """
    if not model:
        nothing = F.lit(None).cast("string")
        return rows.select("row", nothing.alias("language"), F.lit(None).cast("double").alias("probability"),
                           nothing.alias("text_language"))
    names = list(model)
    languages = F.array(*map(F.lit, names))
    first = F.when(F.exists("logs", lambda x: x != 0) & (F.col("known") >= 0), _argmax(F.col("logs"), languages))
    judged = _with_likelihoods(rows, model, field).withColumn("first", first)
    # the evidence is stored without the rows, which are read again for the verdict
    text = F.col("text") if field is None else F.col("row").getField(field)
    evidence = rows.select(text.alias("text"), "declared", "suffix", "host", "domain")
    seen = stored(_with_likelihoods(evidence, model).select(first.alias("first"), "declared", "suffix", "host", "domain"))
    every = seen.agg(*[F.count_if(F.col("first") == n) for n in names]).first()
    corpus = np.array(every, float) + 1
    corpus_share = F.array(*[F.lit(float(x)) for x in corpus / corpus.sum()])
    domains = _shares(seen, "domain", names).withColumn("domain_p", _smoothed(F.col("domain_n"), corpus_share))
    hosts = seen.groupBy("host", "domain").agg(
        F.array(*[F.count_if(F.col("first") == n).cast("double") for n in names]).alias("host_n"))
    hosts = stored(hosts.join(domains.select("domain", "domain_p"), "domain", "left")
                   .select("host", F.col("domain").alias("of"), _smoothed(
                       F.col("host_n"), F.coalesce("domain_p", corpus_share)).alias("prior")))
    hosts = hosts.where("host IS NOT NULL").withColumnRenamed("host", "name")
    fused = judged.join(hosts, (F.col("host") == F.col("name")) & F.col("domain").eqNullSafe(F.col("of")), "left")
    logs = F.zip_with("logs", F.coalesce("prior", corpus_share), lambda a, p: a + F.log(p))
    for key in ("declared", "suffix"):
        given = stored(_shares(seen.where(F.col(key).isNotNull()), key, names).withColumnRenamed(key, "value"))
        fused = fused.join(given, F.col(key) == F.col("value"), "left").drop("value")
        witness = F.zip_with(f"{key}_n", F.array(*[F.lit(float(x)) for x in corpus]), lambda n, all_: F.log((n + 0.5) / (all_ + 1)))
        logs = F.zip_with(logs, F.coalesce(witness, F.array_repeat(F.lit(0.0), len(names))), lambda a, b: a + b)
    fused = fused.withColumn("logs", logs)
    odds = F.aggregate("logs", F.lit(0.0), lambda s, x: s + F.exp(x - F.array_max("logs")))
    return fused.select("row", _argmax(F.col("logs"), languages).alias("language"), (1 / odds / (1 + F.exp(-F.col("known")))).alias("probability"),
                        F.col("first").alias("text_language"))


def keep_identified(docs: DataFrame, accepted: list[str] | None = None, least: float = 0.5, text_col: str = "text",
                    declared_col: str = "lang", host_col: str = "source") -> DataFrame:
    """Keep the documents that are in an accepted language (any known one by default).

    Goes: documents without a letter in their text, and those whose language has a probability below
    ``least`` or isn't accepted.  All columns are kept as they are.
    """
    model = fit_letters(docs.select(F.col(text_col).alias("text"), F.col(declared_col).alias("lang")))
    none = F.lit(None).cast("string")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(declared_col).alias("declared"),
                       none.alias("suffix"), F.col(host_col).cast("string").alias("host"), none.alias("domain"))
    kept = identify(rows, model, text_col).where(F.col("row")[text_col].rlike(r"\p{L}") & (F.col("probability") >= least))
    if accepted is not None:
        kept = kept.where(F.col("language").isin(accepted))
    return kept.select("row.*")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every page.

    Letter triples are learned from the labelled documents.  Evidence beside the text: the ``lang``
    attribute of the page's root element, the last label of its host, and its host and domain.
    Columns: ``page_id``, ``url``, ``declared``, ``text_language``, ``language``, ``probability``.
    """
    model = fit_letters(table(spark, tables_dir, "documents").select("text", "lang"))
    host, _ = host_and_path(F.col("url"))
    labels = F.split("host", r"\.")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    # scripts, styles and tags hold no prose
    prose = F.regexp_replace("html", r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>", " ")
    pages = (table(spark, tables_dir, "pages").withColumn("host", F.nullif(host, F.lit("")))
             .withColumn("declared", F.nullif(declared, F.lit(""))))
    rows = pages.select(F.struct("page_id", "url", "declared").alias("row"), prose.alias("text"), "declared",
                        F.element_at(labels, -1).alias("suffix"), "host",
                        F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), F.lit(2)), ".").alias("domain"))
    return identify(rows, model).select("row.*", "text_language", "language", "probability")
