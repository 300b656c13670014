"""Each job with a plain-SQL statement of its answer must equal that SQL run in DuckDB,
on the regular data and on the odd copy (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import importlib

import pytest

import duckcheck

MODULES = ["mart", "analytics", "checks", "changes", "silver", "graph", "sales"]
HEAVY = {"lake", "streams"}


def _cases(modules):
    out = []
    for name in modules:
        mod = importlib.import_module(f"marketlake.plans.{name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append((name, attr[:-4].lower()))
    return out


CASES = _cases(MODULES)


@pytest.fixture(scope="module")
def duck01(sf01):
    return duckcheck.duck(sf01)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckcheck.duck(odd)


@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf01, duck01, module, job):
    mod = importlib.import_module(f"marketlake.plans.{module}")
    duckcheck.assert_same(getattr(mod, job)(spark, sf01), duck01, getattr(mod, job.upper() + "_SQL"))


@pytest.mark.parametrize("module,job", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, module, job):
    mod = importlib.import_module(f"marketlake.plans.{module}")
    duckcheck.assert_same(getattr(mod, job)(spark, odd), duck_odd, getattr(mod, job.upper() + "_SQL"))


LAKE_CASES = _cases(sorted(HEAVY))


@pytest.mark.parametrize("module,job", LAKE_CASES, ids=[c[1] for c in LAKE_CASES])
def test_lake_and_stream_jobs_match_sql(spark, sf001, module, job):
    mod = importlib.import_module(f"marketlake.plans.{module}")
    duckcheck.assert_same(getattr(mod, job)(spark, sf001), duckcheck.duck(sf001), getattr(mod, job.upper() + "_SQL"))
