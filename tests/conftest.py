"""Shared fixtures: one local Spark session, the fleet data folder and a DuckDB
connection over the same Parquet tables for the reference SQL checks."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import pytest

from fleetlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="fleetlens-test-ckpt-")
    session = build_session("local[4]", "fleetlens-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="fleetlens-wh-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_connect(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_connect(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_connect(odd_dir)


def _norm(v):
    import datetime as dt
    import decimal

    import pandas as pd

    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return [tuple(_norm(v) for v in r) for r in res]


def assert_frames_match(spark_df, con, sql, rel=1e-9, abs_tol=1e-9, ignore=()):
    """The Spark result equals the reference SQL result as a multiset of rows."""
    cols = [c for c in spark_df.columns if c not in ignore]
    got = rows_of_spark(spark_df.select(*cols))
    want = rows_of_duck(con, sql, [f'"{c}"' for c in cols])
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def key(r):
        return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r)

    got.sort(key=key)
    want.sort(key=key)
    bad = [(g, w) for g, w in zip(got, want)
           if not all(_close(a, b, rel, abs_tol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
