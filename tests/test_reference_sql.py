"""Every job that has a reference SQL statement returns exactly its rows."""

from __future__ import annotations

import os

import pytest

from furrow import jobs
from furrow.plans import reference_sql

from .compare import assert_same, duck

NAMES = reference_sql.names()


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, con, reference_sql.statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    """The small tables with NULLs, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, odd_con, reference_sql.statement(name))


@pytest.fixture(scope="module")
def small_con(sf0001):
    return duck(sf0001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_smallest_tables(spark, sf0001,
                                                       small_con, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert_same(df, small_con, reference_sql.statement(name))
