"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 tables
(and the small ``odd`` copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("volume_lines", "deliveries", "text_files", "keyword_files", "prefix_picks", "documents")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="lexiforge-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lexiforge-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request) -> str:
    return os.path.join(data_dir(), request.param)


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield con
    con.close()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
        except TypeError:
            return v.isoformat()
    return v


def spark_rows(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def duck_rows(con, sql, columns):
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)


def assert_same_rows(df, con, sql, columns=None):
    """The DataFrame and the SQL return the same multiset of rows over ``columns``."""
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff_got = [r for r in got if r not in set(want)][:3]
        diff_want = [r for r in want if r not in set(got)][:3]
        raise AssertionError(f"rows differ; only in Spark: {diff_got!r}; only in SQL: {diff_want!r}")
