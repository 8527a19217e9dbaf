"""Small made-up traces with the expected rows worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import trace_from_csv
from tests.test_golden import GOLDEN
from tickwise.operators import capacity, diagnosis, jobs, kmeans, load, quality, tasks
from tickwise.plans.peaks import monitored_series_peaks, peak_drivers_of
from tickwise.schema import TRACE_LINES_SCHEMA


@pytest.fixture(scope="module")
def trace(spark):
    return trace_from_csv(spark, GOLDEN).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_jobs(trace):
    assert rows(jobs.job_summary(trace)) == [
        ("j1", 2, 4, 4, 10, 22, 12, 1),
        ("j2", 3, 5, 4, 30, 72, 42, 2),
        ("j3", 1, 1, 0, None, None, None, 0),
    ]
    assert rows(jobs.machines_per_job(trace)) == [("j1", 2, 4), ("j2", 4, 5), ("j3", 1, 1)]
    top = rows(jobs.top_jobs_by_cpu(jobs.job_cpu_seconds(trace)))
    assert top == [(1, "j1", 2.5, pytest.approx(2.5 / 3.3)), (2, "j2", 0.8, pytest.approx(0.8 / 3.3))]


def test_machines(trace):
    assert rows(capacity.machine_peak_tick(trace)) == [("m1", 201.0, 30, 1), ("m2", 100.0, 12, 3), ("m3", 0.0, 40, 1)]
    assert rows(capacity.machine_usage_summary(trace)) == [
        ("m1", 5, 5.21, 104.2, 201.0, 3),
        ("m2", 3, 3.0, 100.0, 100.0, 1),
        ("m3", 1, 0.0, 0.0, 0.0, 0),
    ]


def test_cluster(trace):
    assert rows(load.cluster_load_hourly(trace)) == [(0, 8, 41.25, 80.0)]
    assert rows(load.cluster_idle_gaps(trace)) == [(14, 20, 6), (22, 30, 8), (31, 40, 9), (41, 70, 29)]
    assert rows(load.machine_idle_gaps(trace)) == [("m1", 14, 30, 16), ("m2", 13, 20, 7)]


def test_peak_drivers(trace):
    # The peaks at ticks 12 (load 60) and 30 (load 80), the second with more usage at rank 1 or 2.
    found = {r.peak_tick: r for r in peak_drivers_of(trace).collect()}
    assert {t: (r.cpu_load, r.job_name, r.job_load, r.share) for t, r in found.items()} == {
        12: (60.0, "j1", 60.0, 1.0),
        30: (80.0, "j2", 80.0, 1.0),
    }


def test_retries_and_quality(spark):
    trace = trace_from_csv(
        spark,
        """
a,t,j, FAILED ,1,5,m,1,1,1,1
a,t,j, FAILED ,1,5,m,1,1,1,1
a,t,j,Terminated,5,9,m,1,1,1,1
b,t,j,Failed,3,3,,NaN,1,,1
c,,j,Running,4,,m,1,1,1,1
d,t,j,ok,-1,5,m,1,1,1,1
e,t,j,ok,7,5,m,1,1,1,1
f,t,j,ok,0,0,m,1,1,1,1
""",
    )
    assert rows(quality.instance_retries(trace)) == [("j", "t", "a", 2, 1, 1, 9)]
    assert dict(rows(quality.trace_quality_report(trace))) == {
        "rows": 8, "missing_time": 1, "end_not_positive": 1, "negative_start": 1, "reversed": 1, "zero_length": 1,
        "no_cpu_avg": 1, "no_cpu_max": 0, "no_mem_avg": 1, "no_mem_max": 0, "no_machine": 1, "no_task": 1, "repeated": 1,
    }
    assert set(dict(rows(quality.trace_quality_report(trace.limit(0)))).values()) == {0}


def test_ingest_quality(spark):
    lines = [
        "", " \t", "i,t,j,ok,1,2,m,1,1,1,1", "i,t,j,ok,1", "i,t,j,ok,1,2,m,1,1,1,1,extra", "i,t,j,ok,x,2,m,1,1,1,1",
        "i,t,j,ok,1.5,,m,NaN,1,,1", "i,t,j,ok,99999999999999999999,2,m,1,Infinity,1,1",
    ]
    frame = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], TRACE_LINES_SCHEMA)
    assert rows(quality.ingest_quality_report(frame)) == [("f", 8, 2, 1, 1, 3, 2)]


def test_large_values_are_summed_or_refused(spark):
    text = "a,t,j,ok,1,2,m,1e18,1,1,1\nb,t,j,ok,1,2,m,5,1,1,1"
    assert rows(load.cluster_load(trace_from_csv(spark, text))) == [(1, 1e18)]
    with pytest.raises(Exception, match="does not fit an exact sum"):
        load.cluster_load(trace_from_csv(spark, text.replace("1e18", "1e33"))).collect()


def test_series_are_compared_as_stored(spark):
    series = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 1.00000001), ("s", 3, 0.5)], "series_id string, tick long, cpu_load double")
    assert rows(monitored_series_peaks(series)) == [("s", 0, 2.0, 3)]


def test_hot_task_is_split(spark):
    """With broadcasts off, the rows of a task holding most of the trace end up in several partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    trace = spark.range(0, 40_000, 1, 8).selectExpr(
        "concat('i', id) AS instance_name", "if(id % 10 < 6, 'hot', concat('t', id % 97)) AS task_name", "'j' AS job_name",
        "'ok' AS status", "id AS start_time", "id + 1 + id % 5 AS end_time", "'m' AS machine_id",
        "1D AS cpu_avg", "1D AS cpu_max", "1D AS mem_avg", "1D AS mem_max",
    )
    expected = rows(tasks.flag_stragglers(trace).groupBy("task_name", "is_straggler").count())
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        flagged = tasks.flag_stragglers(trace).withColumn("partition", F.spark_partition_id()).select("task_name", "is_straggler", "partition").collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len({r.partition for r in flagged if r.task_name == "hot"}) > 1
    counts = {}
    for r in flagged:
        counts[r.task_name, r.is_straggler] = counts.get((r.task_name, r.is_straggler), 0) + 1
    assert sorted(((*key, n) for key, n in counts.items()), key=repr) == expected


def test_load_share_of_the_hot_job(trace):
    # j2 has the most rows; it runs alone at ticks 30 and 40, with no load at 40.
    found = {t: rest for t, *rest in rows(diagnosis.job_load_share(trace))}
    assert len(found) == 8 and found[12] == ["j2", 60.0, 0.0, 0.0]
    assert found[30] == ["j2", 80.0, 80.0, 1.0] and found[40] == ["j2", 0.0, 0.0, None]
    assert rows(diagnosis.job_load_share(trace.limit(0))) == []


def test_waves(spark):
    starts = [0, 0, 60, 121, 121, 181, 500]
    trace = trace_from_csv(spark, "\n".join([f"i{n},t,j,ok,{s},{s + 1},m,1,1,1,1" for n, s in enumerate(starts)] + ["x,u,j,ok,1,2,m,1,1,1,1"]))
    assert rows(diagnosis.task_wave_starts(trace, least_rows=7)) == [("j", "t", 1, 0, 60, 3), ("j", "t", 2, 121, 181, 3), ("j", "t", 3, 500, 500, 1)]
    assert rows(diagnosis.task_wave_starts(trace, least_rows=8)) == []


def test_failed_work(spark):
    trace = trace_from_csv(
        spark,
        """
a,t,j,Failed,0,10,m,100,1,1,1
a,t,j,Failed,0,10,m,100,1,1,1
a,t,j,Terminated,10,20,m,50,1,1,1
b,t,j,Interrupted,0,10,m,10,1,1,1
b,t,j,Terminated,9,20,m,0,1,1,1
c,t,j,Failed,5,,m,10,1,1,1
c,t,j,Terminated,50,60,m,,1,1,1
d,t,k,Terminated,5,6,m,1,1,1,1
""",
    )
    assert rows(diagnosis.failed_work(trace)) == [("j", 3, 1, 11.0, 16.0)]


def test_straggler_machines(spark):
    # On m1 the long run shares two of its ten ticks; on m2 nothing has a load.
    trace = trace_from_csv(
        spark,
        """
a,t,j,ok,0,2,m1,1,30,1,1
b,t,j,ok,0,10,m1,1,10,1,1
c,t,j,ok,5,7,,1,,1,1
d,u,j,ok,5,5,m2,1,1,1,1
""",
    )
    mean = 14 / 3
    assert rows(diagnosis.straggler_machines(trace)) == [
        ("", 1, 0, pytest.approx(2 / mean), None, 0.0),
        ("m1", 2, 1, pytest.approx(12 / mean / 2), 16.0, 40.0),
        ("m2", 1, 0, None, None, None),
    ]


def test_generated_seeds(spark):
    cells = [(0, 1, 1), (1000, 1, 1), (0, 500, 1), (0, 1, 90)]
    points = [(float(a + i % 3), float(b), float(c)) for a, b, c in cells for i in range(30)]
    frame = spark.createDataFrame(points, "duration double, cpu_avg double, mem_avg double")
    assert sorted(kmeans.generate_seeds(frame)) == sorted((a + 1.0, float(b), float(c)) for a, b, c in cells)
    assert sorted(kmeans.generate_seeds(frame.where("duration = 0"), 5)) == [(0.0, 1.0, 1.0), (0.0, 1.0, 90.0), (0.0, 500.0, 1.0)]
    assert kmeans.generate_seeds(frame.limit(0)) == []
