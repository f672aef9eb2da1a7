"""Jobs without an exact statement, checked against brute force or their error bounds."""

from __future__ import annotations

import math

import pytest
from jobcast.plans import log
from jobcast.plans.log import ELIGIBLE_RUNS_SQL, RESOLVE_PROJECTS_SQL
from tests.conftest import data_dir
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_runtime_quantiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    got = {r.queue_name: r for r in log.approx_runtime_quantiles(spark, root).collect()}
    rows = duck(root).execute(f"""
        SELECT queue_name, list_sort(list(job_run_time)) FROM (
            SELECT * FROM ({ELIGIBLE_RUNS_SQL}) QUALIFY row_number() OVER (PARTITION BY row_sha2) = 1
        ) WHERE job_run_time IS NOT NULL GROUP BY queue_name
    """).fetchall()
    assert len(got) == len(rows)
    for queue, values in rows:
        r = got[queue]
        n = len(values)
        assert r.runs == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            lo = sum(1 for v in values if v < est) + 1
            hi = sum(1 for v in values if v <= est)
            # some rank the estimate holds is within 1% of n of the exact rank
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n, (queue, q, est)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_users_within_error(spark, scale):
    root = data_dir(scale)
    got = {r.project_name: r for r in log.approx_distinct_users_per_project(spark, root).collect()}
    want = duck(root).execute(
        f"SELECT project_name, count(DISTINCT user_name), count(DISTINCT row_sha2), count(*) "
        f"FROM ({RESOLVE_PROJECTS_SQL}) GROUP BY project_name"
    ).fetchall()
    assert len(got) == len(want)
    for project, users, runs, rows in want:
        r = got[project]
        assert r.exact_runs == runs
        assert 0 <= r.users_estimate <= rows
        if users < 100:
            assert r.users_estimate == users
        else:
            assert abs(r.users_estimate - users) <= 0.05 * users
