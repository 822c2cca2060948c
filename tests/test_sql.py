"""Every job that keeps reference SQL returns exactly what that SQL returns.

A job's SQL is a module constant in ``staylens.plans`` named after the job in
capitals with a ``_SQL`` suffix.  Both are run over the hand-built tables and
over the smallest sample data folder.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import staylens.plans
from tests import fixtures
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _jobs_with_sql():
    found = []
    for info in pkgutil.iter_modules(staylens.plans.__path__):
        mod = importlib.import_module(f"staylens.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and isinstance(getattr(mod, attr), str):
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    found.append((attr[:-4].lower(), job, getattr(mod, attr)))
    return sorted(found, key=lambda t: t[0])


JOBS = _jobs_with_sql()


def test_jobs_have_sql():
    assert len(JOBS) >= 40


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return fixtures.write_folder(spark, str(tmp_path_factory.mktemp("golden-sql")))


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql_on_hand_built_tables(spark, golden, name, job, sql):
    assert_same_rows(job(spark, golden), sql, golden)


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_sql_on_sample_data(spark, name, job, sql):
    folder = data_dir("sf0.001")
    assert assert_same_rows(job(spark, folder), sql, folder) >= 0
