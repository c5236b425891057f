"""URL filters: longest-match allow and block rules found by a sorted sweep.

A host written from its last label to its first ("net", "example", "blog")
turns "this host and all its subdomains" into a prefix, and a prefix into an
interval of sorted keys.  Intervals of rules either nest or lie apart, so one
pass over sorted hosts needs only a stack of the rules that are active.  The
sweep runs over distinct hosts, range-partitioned; every rule is copied to the
key ranges that its interval meets, so each range starts with a full stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerwise.llm.storage import stored, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hosts drawn to balance the key ranges; the sweep itself covers every host.
RANGE_SAMPLE = 20_000

#: Site rules: host with all subdomains, then the path that a URL's path must start with.
SITE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path before ``?`` or ``#``; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from last to first, each closed by a character that sorts before all others."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


def _in_ranges(cuts: list[str]):
    """Give hosts the key range they lie in, and rules every range their interval meets."""
    edges = np.array(cuts, dtype=object)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            low = np.searchsorted(edges, rows["key"].to_numpy(object), side="right")
            top = (rows["key"] + "\U0010ffff").to_numpy(object)
            high = np.where(rows["rules"].notna(), np.searchsorted(edges, top, side="right"), low)
            rows["rules"] = [None if r is None else list(r) for r in rows["rules"]]
            rows["part"] = [list(range(a, b + 1)) for a, b in zip(low, high)]
            yield rows

    return assign


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pass over sorted keys with a stack of active rules; report each host that has some."""
    part, stack = None, []
    for rows in batches:
        keys, active = [], []
        for p, key, rules in zip(rows["part"], rows["key"], rows["rules"]):
            if p != part:
                part, stack = p, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rules is not None:
                stack.append((key, rules))
            elif stack:
                keys.append(key)
                active.append([rule for _, nested in stack for rule in nested])
        yield pd.DataFrame({"key": keys, "active": active}, dtype=object)


def active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that fit each host (``key``), whatever the path.

    ``rules`` has ``rule`` (host and path, as in ``example.net/en/``) and ``verdict``.  Rules with a
    null or an empty host are ignored.
    """
    spark = hosts.sparkSession
    host = F.translate(F.regexp_extract("rule", r"^[^/]*", 0), UPPER, LOWER)
    by_host = (rules.where(F.col("verdict").isNotNull() & (host != ""))
               .groupBy(host_key(host).alias("key"))
               .agg(F.collect_set(F.struct(F.regexp_extract("rule", r"^[^/]*(.*)$", 1).alias("path"),
                                           "rule", "verdict")).alias("rules")))
    kind = by_host.schema["rules"].dataType.simpleString()
    distinct = stored(hosts.select("key").distinct())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = sorted(r["key"] for r in distinct.orderBy(F.xxhash64("key"), "key").limit(RANGE_SAMPLE).collect())
    cuts = sorted({drawn[len(drawn) * k // parts] for k in range(1, parts)}) if drawn else []
    both = by_host.unionByName(distinct.withColumn("rules", F.lit(None).cast(kind)))
    return (both.mapInPandas(_in_ranges(cuts), f"key string, rules {kind}, part array<int>")
            .withColumn("part", F.explode("part"))
            .repartition(parts, "part")
            .sortWithinPartitions("part", "key", F.col("rules").isNull())
            .mapInPandas(_sweep, f"key string, active {kind}"))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Apply allow and block rules to every URL.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path; the
    longest rule wins, and of one rule given both verdicts, block.  URLs that no rule fits, null URLs
    and URLs without ``://`` get ``default`` and a null rule.  Repeated rows stay.  Only ``id_col``
    and ``url_col`` are read.  Columns: the id, ``host``, ``path``, ``rule``, ``verdict``.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = urls.select(F.col(id_col), host.alias("host"), path.alias("path"), host_key(host).alias("key"))
    active = stored(active_rules(parsed, rules)).withColumnRenamed("key", "of")
    fits = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct(F.length(r["rule"]), r["rule"].alias("rule"),
                                                            r["verdict"].alias("verdict"))))
    return (parsed.join(active, F.col("key") == F.col("of"), "left").withColumn("best", best)
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages"), rules)
