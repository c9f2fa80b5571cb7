"""Each job that has reference SQL returns exactly the rows DuckDB computes over the same tables."""

from __future__ import annotations

import importlib
import inspect

import pytest

from helpers import diff, duck_rows, spark_rows
from tidemark.plans.reference_sql import REFERENCE_SQL

PLAN_MODULES = ["logs", "lake", "players", "history", "checks", "web", "profiles", "streams"]
# Jobs that write thousands of small lake folders run on the smallest tables only.
LAKE_JOBS = {"daily_archive", "archive_by_source_file", "overwrite_day_partition", "register_archive_partitions",
             "stream_archive"}


def _jobs():
    found = {}
    for name in PLAN_MODULES:
        mod = importlib.import_module(f"tidemark.plans.{name}")
        for n, f in inspect.getmembers(mod, inspect.isfunction):
            if f.__module__ == mod.__name__:
                found[n] = f
    return found


JOBS = _jobs()
CASES = [(n, "small") for n in sorted(REFERENCE_SQL)] + \
        [(n, f) for f in ("medium", "odd") for n in sorted(REFERENCE_SQL) if n not in LAKE_JOBS]


def test_every_statement_names_a_job():
    assert set(REFERENCE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name,folder", CASES)
def test_job_equals_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    cols, want = duck_rows(root, REFERENCE_SQL[name])
    got = spark_rows(JOBS[name](spark, root), cols)
    assert got == want, diff(got, want)
