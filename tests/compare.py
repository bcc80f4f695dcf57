"""Order-free comparison of a Spark result with DuckDB's answer to the same question."""

from __future__ import annotations

import datetime
from collections import Counter
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "sample_sheet", "fastq_lines", "alignments", "contigs", "ref_bins", "known_sites",
    "run_status", "time_logs", "program_records", "file_inventory",
)


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of `folder` as a view of its own name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.6g}")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows; return the row count."""
    got = rows_of(df.collect())
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = rows_of(cur.fetchall())
    assert df.columns == want_cols, f"columns {df.columns} != {want_cols}"
    if got != want:
        g, w = Counter(got), Counter(want)
        extra = sorted((g - w).elements(), key=repr)[:5]
        missing = sorted((w - g).elements(), key=repr)[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; only in SQL: {missing}")
    return len(got)
