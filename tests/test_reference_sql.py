"""Each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import math

import duckdb
import pytest

from stratus import jobs, oracles
from stratus.streaming import jobs as streams

TABLES = ["city_lists", "client_records", "owm_responses", "observation_store", "lake_rows", "event_messages"]


def normalised(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalised(v) for v in value)
    return value


def rows(records):
    return sorted((tuple(normalised(v) for v in r) for r in records), key=repr)


def job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.01/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(oracles.SQL))
def test_query_matches_sql(spark, data_dir, duck, name):
    df = job(name)(spark, f"{data_dir}/sf0.01")
    expected = duck.sql(oracles.SQL[name])
    assert df.columns == expected.columns
    assert rows(df.collect()) == rows(expected.fetchall())
