"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from trendlens.plans import feature_jobs, ingest_jobs, stream_jobs, topic_jobs
from trendlens.plans.sql import available, reference_sql

TABLES = ["category_responses", "search_polls", "video_responses", "video_catalog", "topic_messages", "video_labels"]
PLANS = (stream_jobs, topic_jobs, ingest_jobs, feature_jobs)
JOBS = {name: next(getattr(m, name) for m in PLANS if hasattr(m, name)) for name in available()}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables, duck, name):
    df = JOBS[name](spark, tables)
    got = _rows(tuple(r) for r in df.collect())
    cur = duck.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    assert cols == df.columns
    want = _rows(cur.fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, abs_tol=1e-6)
            else:
                assert a == b, (name, g, w)
