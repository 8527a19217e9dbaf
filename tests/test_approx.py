"""Approximate analyses stay within their stated error against exact answers."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from tickwise.operators import jobs, load, tasks
from tickwise.plans.tables import instances
from tickwise.schema import TRACE_SCHEMA


@pytest.fixture(scope="module")
def trace(spark, small_dir):
    return instances(spark, small_dir).cache()


def test_job_list_approx(trace):
    exact = {r.job_name: (r.task_count, r.instance_count) for r in jobs.job_list(trace).collect()}
    approx = {r.job_name: (r.task_count_est, r.instance_count) for r in jobs.job_list_approx(trace).collect()}
    assert approx.keys() == exact.keys()
    within = 0
    for job, (est, n) in approx.items():
        true, true_n = exact[job]
        assert n == true_n and est >= 1
        assert abs(est - true) <= max(1, 0.15 * true)
        within += abs(est - true) <= max(1, 0.05 * true)
    assert within >= 0.99 * len(exact)


def test_machines_per_job_approx(trace):
    exact = {r.job_name: r.machine_count for r in jobs.machines_per_job(trace).collect()}
    for r in jobs.machines_per_job_approx(trace).collect():
        true = exact[r.job_name]
        assert (r.machine_count_est == 0) == (true == 0)
        assert abs(r.machine_count_est - true) <= max(1, 0.15 * true)


def rank_ok(sorted_values, value, q, slack):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    return value in sorted_values and hi >= q * n - slack and lo <= q * n + slack


def test_task_duration_quantiles(trace):
    durations = {}
    for r in tasks.valid_instances(trace).select("job_name", "task_name", "duration").collect():
        durations.setdefault((r.job_name, r.task_name), []).append(r.duration)
    rows = tasks.task_duration_quantiles(trace).collect()
    assert len(rows) == len(durations)
    for r in rows:
        values = sorted(durations[(r.job_name, r.task_name)])
        assert r.instance_count == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(values, v, q, 0.01 * len(values) + 1)


def test_cluster_load_quantiles(trace):
    loads = sorted(r.cpu_load for r in load.cluster_load(trace).collect())
    (row,) = load.cluster_load_quantiles(trace).collect()
    assert row.tick_count == len(loads) and row.max_load == loads[-1]
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert rank_ok(loads, v, q, 0.001 * len(loads) + 1)


def test_heavy_tasks(spark):
    # A made-up trace where two tasks dominate and one sits just under the bar.
    rnd = random.Random(3)
    rows = []
    for i in range(5000):
        pick = rnd.random()
        task = "hot" if pick < 0.3 else "warm" if pick < 0.32 else "cool" if pick < 0.3285 else f"t{i % 700}"
        rows.append((f"i{i}", task, "j1", "ok", 1, 2, "m", 1.0, 1.0, 1.0, 1.0))
    trace = spark.createDataFrame(rows, TRACE_SCHEMA)
    n = trace.count()
    exact = {r.task_name: r.instance_count for r in jobs.instances_per_task(trace).collect()}
    got = {r.task_name: r.rows_est for r in jobs.heavy_tasks(trace).collect()}
    for task, count in exact.items():
        if count >= 0.01 * n:
            assert task in got
        if count < 0.009 * n:
            assert task not in got
    for task, est in got.items():
        assert abs(est - exact[task]) <= 0.001 * n
    assert "hot" in got and "warm" in got


def test_heavy_tasks_on_tables(spark, trace):
    n = trace.count()
    got = jobs.heavy_tasks(trace).collect()
    exact = jobs.instances_per_task(trace).where(F.col("instance_count") >= 0.01 * n).count()
    assert len(got) == exact
