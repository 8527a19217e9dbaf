"""Rows that rarely share a key are dealt to tasks before they are grouped."""

import random

import pytest

from tests.conftest import trace_from_csv
from tickwise.operators import load as operators
from tickwise.operators import peaks as rules
from tickwise.plans import load, peaks


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_machine_series_are_summed_in_one_sort(spark, small_dir):
    plan = plan_of(load.machine_load(spark, small_dir))
    assert not [line for line in plan if "HashAggregate" in line]
    assert len([line for line in plan if "Exchange" in line]) == len([line for line in plan if " Sort [" in line]) == 1


def test_machine_peaks_need_few_segments(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        start, cpu = rng.randint(-20, 900), rng.randint(0, 4)
        rows.append(f"i{i},t,j,Terminated,{start},{start + rng.choice([1, 2, 9, 70])},m{i % 2},{cpu},{cpu + start // 90},1,1")
    trace = trace_from_csv(spark, "\n".join(rows))
    ticks = operators.machine_load(trace)
    whole = rules.rank_peaks(rules.detect_peaks(ticks, ["machine_id"], value="cpu_load"), ["machine_id"])
    for width in (7, 2048):
        assert sorted(map(tuple, peaks.ranked_machine_peaks(trace, width).collect())) == sorted(map(tuple, whole.collect()))
    segments = operators.cut_segments(operators.cpu_intervals(trace, "max"), ["machine_id"])
    assert rules.peak_segments(segments, ["machine_id", "_bucket"]).count() < segments.count() / 3
