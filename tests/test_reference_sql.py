"""Queries of the catalogue against their reference SQL run by DuckDB on
the same parquet tables, on the smallest data folder and on the folder of
odd rows (nulls, repeated rows, repeated keys)."""

import math
import os
from collections import Counter

import pytest

from roadsnap.oracles import ORACLE_SQL
from roadsnap.plans import jobs, queries

TABLES = ("track_lines", "osm_text", "gps_fixes", "result_lines")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(sql, data_dir):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_equals_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(queries, name, None) or getattr(jobs, name)
    df = df(spark, data_dir)
    cols = df.columns
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    pdf = _duck(ORACLE_SQL[name], data_dir)
    want = Counter(tuple(_norm(v) for v in rec) for rec in pdf[cols].itertuples(index=False, name=None))
    assert got == want
