"""Write-once tables in the shared workspace.

Computed tables (clean logs, fold datasets, stored features, encoder state)
are written under a key that names the data they came from.  A table is used
only after Spark committed its write (the ``_SUCCESS`` marker), every attempt
writes into a fresh folder, and nothing is ever deleted, so a stopped job
leaves no half-written table behind that a later run could mistake for a
finished one.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.session import ensure_checkpoint_dir

WORKSPACE_CONF = "answerwise.workspace"


def workspace(spark: SparkSession) -> str:
    """Root folder for stored tables.

    ``answerwise.workspace`` when set, else ``answerwise`` under the cluster's
    shared ``spark.checkpoint.dir``.
    """
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/answerwise"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(jpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (a marker or a manifest); fails if it already exists."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def completed_attempt(spark: SparkSession, base: str) -> str | None:
    """The first attempt folder under ``base`` whose write was committed, if any."""
    for attempt in list_dirs(spark, base):
        if attempt.rsplit("/", 1)[-1].startswith("attempt-") and is_complete(spark, attempt):
            return attempt
    return None


def build_once(spark: SparkSession, base: str, build: Callable[[], DataFrame],
               partition_by: Iterable[str] | None = None) -> str:
    """Return the committed table under ``base``, writing it first if none exists."""
    done = completed_attempt(spark, base)
    if done:
        return done
    target = f"{base.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    writer = build().write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return qualify(spark, target)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme included), as listings return it."""
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath))


def read_once(spark: SparkSession, base: str, build: Callable[[], DataFrame],
              partition_by: Iterable[str] | None = None) -> DataFrame:
    return spark.read.parquet(build_once(spark, base, build, partition_by))


def digest(*parts: object) -> str:
    """Short stable hash of JSON-serialisable parts, used in table keys."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def files_version(spark: SparkSession, df: DataFrame) -> str:
    """Version of the files behind a scan: their paths, sizes and change times.

    Metadata only, so it costs no pass over the data: one listing per folder
    of input files rather than one request per file.
    """
    by_dir: dict[str, set[str]] = {}
    for name in df.inputFiles():
        name = qualify(spark, name)          # one spelling for listing and input names
        parent, _, _ = name.rpartition("/")
        by_dir.setdefault(parent, set()).add(name)
    entries = []
    for parent, names in sorted(by_dir.items()):
        fs, jpath = _fs(spark, parent)
        for status in fs.listStatus(jpath):
            path = str(status.getPath())
            if path in names:
                entries.append((path, status.getLen(), status.getModificationTime()))
    if len(entries) != sum(len(v) for v in by_dir.values()):
        raise RuntimeError("input files changed while their version was being read")
    return digest(sorted(entries))


def content_version(df: DataFrame) -> str:
    """Version of a small derived table from its content (row count and a row-hash sum).

    Order-free, so any partitioning of the same rows gives the same version.
    """
    cols = [F.col(c) for c in sorted(df.columns)]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).first()
    return digest(df.schema.simpleString(), row["n"], str(row["h"]))
