"""Boundary rules: stragglers, peaks, exact sums, core rounding and irregular raw rows."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import trace_from_csv
from tickwise.operators import capacity, load, peaks, tasks
from tickwise.plans.peaks import ranked_cluster_peaks
from tickwise.sources.trace import read_trace_text


@pytest.mark.parametrize(
    "durations, stragglers",
    [((4, 6), 0), ((10, 11, 14), 1), ((0, 0), 0), ((1, 1, 10), 1)],
)
def test_straggler_threshold(spark, durations, stragglers):
    text = "\n".join(f"i{k},t,j,ok,100,{100 + d},m,1,1,1,1" for k, d in enumerate(durations))
    (row,) = tasks.task_list(trace_from_csv(spark, text)).collect()
    assert row.straggler_count == stragglers


PEAK_CASES = [
    ((1, 3, 2), [(0, 4.0, 3)]),
    ((1, 3, 3, 2), []),
    ((1, 2, 3), []),
    ((5, 1, 3, 1), [(0, 5.0, 2)]),
    ((5, 1, 3, 7, 2), [(0, 5.0, 2), (3, 7.0, 2)]),
    ((2, 2, 4, 1), [(2, 4.0, 2)]),
    ((0, 0), []),
    ((2, 3, 1, 5, 1), [(0, 5.0, 3), (3, 5.0, 2)]),
]


@pytest.mark.parametrize("loads, expected", PEAK_CASES)
@pytest.mark.parametrize("width", [1, 2, 2048])
def test_peak_rule(spark, loads, expected, width):
    series = spark.createDataFrame([(t + 1, float(v)) for t, v in enumerate(loads)], "tick long, v double")
    series = series.select("tick", F.col("v").cast("decimal(24,6)").alias("load"))
    found = peaks.with_double_usage(peaks.detect_peaks(series, width=width))
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_equal_usage_ranks_earlier_first(spark):
    series = spark.createDataFrame([(t + 1, float(v)) for t, v in enumerate((2, 3, 1, 5, 1))], "tick long, v double")
    series = series.select("tick", F.col("v").cast("decimal(24,6)").alias("load"))
    ranked = peaks.rank_peaks(peaks.with_double_usage(peaks.detect_peaks(series)))
    assert [tuple(r) for r in ranked.orderBy("peak_rank").collect()] == [(1, 0, 5.0, 3), (2, 3, 5.0, 2)]


def test_exact_sums_keep_plateau(spark):
    # In doubles 0.1 + 0.2 exceeds 0.3 and would make a false peak.
    text = "\n".join(
        [
            "a,t,j,ok,1,2,m,0.3,0.3,1,1",
            "b,t,j,ok,2,3,m,0.1,0.1,1,1",
            "c,t,j,ok,2,3,m,0.2,0.2,1,1",
            "d,t,j,ok,3,4,m,0.1,0.1,1,1",
        ]
    )
    trace = trace_from_csv(spark, text)
    assert ranked_cluster_peaks(trace).count() == 0
    loads = dict((r.tick, r.cpu_load) for r in load.cluster_load(trace).collect())
    assert loads == {1: 0.3, 2: 0.3, 3: 0.1}


def test_core_rounding(spark):
    text = "\n".join(
        [
            "a,t,j,ok,1,2,m100,50,100,1,1",
            "b,t,j,ok,1,2,m101,50,100.01,1,1",
            "c,t,j,ok,1,2,mzero,50,0,1,1",
            "d,t,j,ok,1,2,,50,250,1,1",
        ]
    )
    got = {r.machine_id: r.cores for r in capacity.machine_cores(trace_from_csv(spark, text)).collect()}
    assert got == {"m100": 1, "m101": 2, "mzero": 0, "": 3}


def test_irregular_rows(spark, tmp_path):
    # Made-up raw lines with the kinds of damage delivered files carry.
    path = tmp_path / "trace.csv"
    path.write_text(
        "\n".join(
            [
                "a,t,j,ok,,5,m,1,1,1,1",
                "b,t,j,ok,x,5,m,1,1,1,1",
                "c,t,j,ok,1.5,5,m,1,1,1,1",
                "d,t,j,ok,1,5,m",
                "e,t,j,ok,1,5,m,1,1,1,",
                "f,t,j,ok,1,,,,,,",
                "g,,j,ok,1,5,m,1,1,1,1",
                "h,t,j,ok,1,5,m,1,1,1,1,extra",
                'k,"t,j,ok,1,5,m,NaN,1,1,1',
                "   ",
                "",
            ]
        )
        + "\n"
    )
    rows = {r.instance_name: r for r in read_trace_text(spark, str(path)).collect()}
    assert sorted(rows) == ["a", "b", "c", "d", "e", "f", "g", "h", "k"]
    assert rows["a"].start_time is None and rows["b"].start_time is None and rows["c"].start_time is None
    assert rows["d"].cpu_avg is None and rows["d"].mem_max is None and rows["d"].start_time == 1
    assert rows["e"].mem_max is None and rows["e"].mem_avg == 1.0
    assert rows["f"].end_time is None and rows["f"].machine_id == ""
    assert rows["g"].task_name == ""
    assert rows["h"].mem_max == 1.0
    assert rows["k"].task_name == '"t' and rows["k"].cpu_avg is None


def test_time_and_metric_parsing(spark):
    values = ["5", "-3", "1e3", " 5", "9223372036854775808", "1.5e2", "Infinity", "-.5", "+2.", "1e999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    from tickwise.functions.parse import parse_metric, parse_time

    got = [(r.t, r.m) for r in df.select(parse_time(F.col("v")).alias("t"), parse_metric(F.col("v")).alias("m")).collect()]
    assert got == [
        (5, 5.0), (-3, -3.0), (None, 1000.0), (None, None), (None, 9.223372036854776e18),
        (None, 150.0), (None, None), (None, -0.5), (None, 2.0), (None, None),
    ]
