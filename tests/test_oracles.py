"""Each job with reference SQL returns the same multiset of rows as DuckDB."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from geozone import jobs
from geozone.plans.oracles import ORACLES

TABLES = ("taxi_trips", "taxi_trips_legacy", "zone_files")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = _duck(sf001, ORACLES[name])
    assert sum(got.values()) == sum(want.values())
    assert got == want
