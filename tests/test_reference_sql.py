"""Every job that has reference SQL returns exactly what the SQL returns, on two data sets.

The odd data set holds nulls, repeated rows and repeated keys.
"""

import importlib
import os

import duckdb
import pytest

from conftest import assert_same_rows

PLAN_MODULES = ["gold", "checks", "feed", "dashboard", "fleet", "classification", "ingest", "daily", "publishing"]


def _pairs():
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"sirenflow.plans.{name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(mod, attr[:-4].lower(), id=f"{name}.{attr[:-4].lower()}")


def _duck(lake):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(lake):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{lake}/{f}'")
    return con


@pytest.fixture(scope="module")
def duck_small(lake_small):
    return _duck(lake_small)


@pytest.fixture(scope="module")
def duck_odd(lake_odd):
    return _duck(lake_odd)


@pytest.mark.parametrize("module,name", list(_pairs()))
def test_matches_reference_sql(spark, module, name, lake_small, lake_odd, duck_small, duck_odd):
    sql = getattr(module, name.upper() + "_SQL")
    for lake, con in ((lake_small, duck_small), (lake_odd, duck_odd)):
        df = getattr(module, name)(spark, lake)
        expected = con.sql(sql)
        assert list(df.columns) == list(expected.columns)
        assert_same_rows(df.collect(), expected.fetchall())
