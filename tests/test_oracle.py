"""Every job with a ``<NAME>_SQL`` constant beside it must return the same rows
as that SQL run by DuckDB over the same tables (order-insensitive, floats
compared with a relative tolerance)."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tessera.plans
from conftest import assert_same_rows, rows_of_duck, rows_of_spark


def _pairs():
    found = []
    for mod_info in pkgutil.iter_modules(tessera.plans.__path__):
        mod = importlib.import_module(f"tessera.plans.{mod_info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr.isupper():
                fn_name = attr[:-4].lower()
                fn = getattr(mod, fn_name, None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(mod, attr), id=fn_name))
    return found


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql), job.__name__)


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck_odd, sql), job.__name__)
