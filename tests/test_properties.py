"""Properties checked against brute force on seeded random inputs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickwise.operators import jobs, load, peaks
from tickwise.schema import TRACE_SCHEMA


def random_trace(spark, seed, n=120):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = rnd.randint(-3, 60)
        end = start + rnd.choice([-2, 0, 1, 1, 2, 3, 5, 8, 20])
        cpu = rnd.choice([None, 0.0, 0.25, 0.5, 1.0, 1.5, 2.0, 0.1, 0.2, 0.3])
        rows.append(
            (f"i{i}", f"t{rnd.randint(0, 4)}", f"j{rnd.randint(0, 2)}", "ok", start, end,
             rnd.choice(["m1", "m2", None, ""]), cpu, cpu, 1.0, 1.0)
        )
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def brute_load(trace_rows, metric="cpu_avg"):
    out = {}
    for r in trace_rows:
        cpu = getattr(r, metric)
        if r.start_time is None or r.end_time is None or r.start_time >= r.end_time or cpu is None:
            continue
        for t in range(r.start_time, r.end_time):
            out[t] = out.get(t, 0) + round(cpu * 10**6)
    return {t: v / 10**6 for t, v in out.items()}


def brute_peaks(series):
    """The all-time-high walk, row by row."""
    best, open_start, usage, found = 0, None, 0, []
    for t, v in series:
        if v > best:
            if open_start is None:
                open_start, usage = t - 1, 0
            usage += v
            best = v
        elif v == best:
            open_start = None
        else:
            if open_start is not None:
                found.append((open_start, usage, t - open_start))
            open_start = None
    return found


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("width", [3, 16, 2048])
def test_sweep_equals_expansion(spark, seed, width):
    trace = random_trace(spark, seed)
    expected = brute_load(trace.collect())
    got = {r.tick: r.cpu_load for r in load.cluster_load(trace, width=width).collect()}
    assert got == pytest.approx(expected)
    expanded = load.expand_ticks(load.cpu_intervals(trace)).groupBy("tick").agg(F.sum("cpu").alias("s"))
    assert {r.tick: r.s for r in expanded.collect()} == pytest.approx(expected)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("width", [2, 7, 2048])
def test_peaks_equal_walk_over_ticks(spark, seed, width):
    trace = random_trace(spark, seed, n=60)
    series = sorted(brute_load(trace.collect()).items())
    expected = brute_peaks([(t, round(v * 10**6)) for t, v in series])
    expected = sorted((s, round(u / 10**6, 6), d) for s, u, d in expected)
    segments = load.load_segments(load.cpu_intervals(trace), width=width)
    found = peaks.with_double_usage(peaks.detect_peaks(peaks.segment_probe_ticks(segments), width=width))
    assert sorted((r.peak_start, round(r.usage, 6), r.duration) for r in found.collect()) == expected


@pytest.mark.parametrize("seed", range(5))
def test_peaks_on_random_series(spark, seed):
    rnd = random.Random(seed)
    ticks = sorted(rnd.sample(range(200), 80))
    series = [(t, rnd.choice([0, 1, 2, 3, 3, 4, 5, 8])) for t in ticks]
    df = spark.createDataFrame(series, "tick long, load long").withColumn("load", F.col("load").cast("decimal(24,6)"))
    got = sorted(tuple(r) for r in peaks.with_double_usage(peaks.detect_peaks(df, width=9)).collect())
    assert got == sorted((s, float(u), d) for s, u, d in brute_peaks(series))


@pytest.mark.parametrize("seed", range(3))
def test_segments_cover_load_exactly(spark, seed):
    trace = random_trace(spark, seed)
    expected = brute_load(trace.collect())
    segs = load.cluster_load_segments(trace, width=5).collect()
    covered = {}
    for s in segs:
        for t in range(s.seg_start, s.seg_end):
            assert t not in covered
            covered[t] = s.cpu_load
    assert covered == pytest.approx(expected)
    by_start = {s.seg_start: s for s in segs}
    for s in segs:
        nxt = by_start.get(s.seg_end)
        assert nxt is None or nxt.cpu_load != s.cpu_load


def test_job_totals_equal_rows(spark):
    trace = random_trace(spark, 11, n=300)
    total = jobs.job_list(trace).agg(F.sum("instance_count")).first()[0]
    assert total == trace.count()


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_results_ignore_partitioning(spark, partitions):
    trace = random_trace(spark, 5).repartition(partitions)
    got = sorted(tuple(r) for r in load.cluster_load(trace, width=4).collect())
    ref = sorted(tuple(r) for r in load.cluster_load(random_trace(spark, 5)).collect())
    assert got == ref


def test_long_intervals_expand_in_chunks(spark):
    rows = [("i", "t", "j", "ok", -5, 10_000, "m", 1.0, 2.0, 1.0, 1.0), ("k", "t", "j", "ok", 9_990, 10_003, "m", 0.5, 1.0, 1.0, 1.0)]
    trace = spark.createDataFrame(rows, TRACE_SCHEMA)
    ticks = load.expand_ticks(load.cpu_intervals(trace))
    assert ticks.count() == 10_005 + 13
    assert ticks.agg(F.min("tick"), F.max("tick"), F.countDistinct("tick")).first() == (-5, 10_002, 10_008)
    series = {r.tick: r.cpu_load for r in load.cluster_load(trace).collect()}
    assert len(series) == 10_008 and series[9_995] == 1.5 and series[10_001] == 0.5


@pytest.mark.parametrize("metric", ["avg", "max"])
def test_ticks_are_dealt_evenly_from_one_file_part(spark, metric):
    # One long run, and many equal ones that start together.
    rows = [("i", "t", "j", "ok", -5, 20_000, "m", 1.0, 2.0, 1.0, 1.0)]
    rows += [("k", "t", "j", "ok", 700, 740, None, 0.5, 1.5, 1.0, 1.0)] * 500
    trace = spark.createDataFrame(rows, TRACE_SCHEMA).coalesce(1)
    ticks = load.expand_ticks(load.cpu_intervals(trace, metric))
    long_cpu, short_cpu = (1.0, 0.5) if metric == "avg" else (2.0, 1.5)
    expected = Counter({("m", t, long_cpu): 1 for t in range(-5, 20_000)})
    expected.update({("", t, short_cpu): 500 for t in range(700, 740)})
    assert Counter(map(tuple, ticks.collect())) == expected
    per_task = [r["count"] for r in ticks.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) == 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(per_task) < sum(per_task) / 2


def test_no_intervals_expand_to_no_ticks(spark):
    assert load.expand_ticks(load.cpu_intervals(spark.createDataFrame([], TRACE_SCHEMA))).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_peak_drivers_against_brute_force(spark, seed):
    from tickwise.plans.peaks import peak_drivers_of

    rnd = random.Random(seed)
    rows = []
    for i in range(80):
        start = rnd.randint(0, 60)
        end = start + rnd.choice([1, 2, 3, 5, 9])
        rows.append((f"i{i}", "t", f"j{rnd.randint(0, 3)}", "ok", start, end, "m", rnd.choice([0.5, 1.0, 2.0, 3.25]), 1.0, 1.0, 1.0))
    trace = spark.createDataFrame(rows, TRACE_SCHEMA)
    series = sorted(brute_load(rows_as_trace(rows)).items())
    walk = brute_peaks([(t, round(v * 10**6)) for t, v in series])
    got = {r.peak_start: r for r in peak_drivers_of(trace, width=8).collect()}
    assert sorted(got) == sorted(s for s, _, _ in walk)
    for start, _, _ in walk:
        r = got[start]
        per_job = {}
        for row in rows:
            if row[4] <= r.peak_tick < row[5]:
                per_job[row[2]] = per_job.get(row[2], 0) + row[7]
        best = max(per_job.items(), key=lambda kv: (kv[1], [-ord(c) for c in kv[0]]))
        assert r.job_name == best[0] and r.job_load == pytest.approx(best[1])
        assert r.cpu_load == pytest.approx(sum(per_job.values()))
        assert r.peak_tick > r.peak_start


def rows_as_trace(rows):
    from types import SimpleNamespace

    return [SimpleNamespace(start_time=r[4], end_time=r[5], cpu_avg=r[7]) for r in rows]
