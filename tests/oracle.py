"""Compare a Spark result with the DuckDB statement of the same query, over the same tables."""

import math
import os
from pathlib import Path

import duckdb

TABLES = ["interactions", "questions", "lectures", "cv_windows"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def sql_of(package, name: str) -> str:
    return (Path(package.__file__).parent / f"{name}.sql").read_text()


def run_sql(tables_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_dir, t)}.parquet'")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return [tuple(dict(zip(names, r))[c] for c in columns) for r in res.fetchall()]


def assert_matches(df, tables_dir: str, sql: str):
    got = rows(df.collect())
    want = rows(run_sql(tables_dir, sql, df.columns))
    assert len(got) == len(want)
    assert got == want
