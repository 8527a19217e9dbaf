"""Hand-traced results on a ten-row trace (the rows are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import trace_from_csv
from tickwise.operators import capacity, jobs, kmeans, load, report_lines, tasks
from tickwise.plans.peaks import ranked_cluster_peaks

# i4 makes a plateau, i6 a true zero load after an idle gap, i7 has zero length,
# i8 is reversed, i9 has no metrics and i10 ends at 0.
GOLDEN = """
i1,t1,j1,ok,10,14,m1,10,50,1,2
i2,t1,j1,ok,11,13,m1,20,60,1,2
i3,t1,j1,ok,12,13,m2,30,100,2,3
i4,t2,j1,ok,20,22,m2,70,100,2,3
i5,t1,j2,ok,30,31,m1,80,201,4,5
i6,t1,j2,ok,40,41,m3,0,0,0,0
i7,t1,j2,ok,50,50,m4,5,5,1,1
i8,t2,j2,ok,60,55,m1,5,5,1,1
i9,t3,j2,ok,70,72,m5,,,,
i10,t1,j3,ok,0,0,m1,5,5,1,1
"""


@pytest.fixture(scope="module")
def trace(spark):
    return trace_from_csv(spark, GOLDEN).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_task_list(trace):
    assert rows(tasks.task_list(trace)) == [
        ("j1", "t1", 4, 3, 1),
        ("j1", "t2", 2, 1, 0),
        ("j2", "t1", 20, 3, 2),
        ("j2", "t3", 2, 1, 0),
    ]


def test_task_list_matches_per_row_flags(trace):
    flagged = tasks.flag_stragglers(trace).groupBy("job_name", "task_name").agg(
        F.count_if("is_straggler").alias("s")
    )
    assert rows(flagged) == [(j, t, s) for j, t, _, _, s in rows(tasks.task_list(trace))]


def test_job_list(trace):
    assert rows(jobs.job_list(trace)) == [("j1", 2, 4), ("j2", 3, 5), ("j3", 1, 1)]


def test_cluster_load(trace):
    assert rows(load.cluster_load(trace, "avg")) == [
        (10, 10.0), (11, 30.0), (12, 60.0), (13, 10.0), (20, 70.0), (21, 70.0), (30, 80.0), (40, 0.0)
    ]
    assert rows(load.cluster_load(trace, "max")) == [
        (10, 50.0), (11, 110.0), (12, 210.0), (13, 50.0), (20, 100.0), (21, 100.0), (30, 201.0), (40, 0.0)
    ]


def test_ranked_peaks(trace):
    avg = [tuple(r) for r in ranked_cluster_peaks(trace, "avg").orderBy("peak_rank").collect()]
    assert avg == [(1, 9, 100.0, 4), (2, 29, 80.0, 11)]
    mx = [tuple(r) for r in ranked_cluster_peaks(trace, "max").orderBy("peak_rank").collect()]
    assert mx == [(1, 9, 370.0, 4)]


def test_machine_cores(trace):
    got = rows(capacity.machine_cores(trace).select("machine_id", "cores"))
    assert got == [("m1", 3), ("m2", 1), ("m3", 0)]


def test_text_layouts(trace):
    task_lines = {r.line for r in report_lines.task_lines(tasks.task_list(trace)).collect()}
    assert "t1 -> j1 : \t4 ; 3 ; 1" in task_lines
    job_lines = {r.line for r in report_lines.job_lines(jobs.job_list(trace)).collect()}
    assert "j1\t2 ; 4" in job_lines
    peak_lines = report_lines.peak_lines(ranked_cluster_peaks(trace)).orderBy("peak_rank").collect()
    assert peak_lines[0].line == "9\t100.0;4"
    machine_lines = {r.line for r in report_lines.machine_lines(capacity.machine_cores(trace)).collect()}
    assert "m1\t3" in machine_lines


SEEDS = [(2.0, 10.0, 1.0), (2.0, 30.0, 1.0), (500.0, 500.0, 500.0)]


def test_one_kmeans_step_anchored(trace):
    points = kmeans.instance_features(trace)
    assert points.count() == 8
    (it,) = kmeans.kmeans_fit(points, SEEDS, iterations=1, anchor_weight=1.0)
    assert it.counts == [5, 3, 0]
    assert it.centroids[0] == pytest.approx((1.5, 50 / 6, 5 / 6))
    assert it.centroids[1] == pytest.approx((1.5, 52.5, 2.25))
    assert it.centroids[2] == SEEDS[2]
    frame = kmeans.history_frame(points.sparkSession, [it])
    lines = {r.line for r in report_lines.centroid_lines(frame).collect()}
    assert "1\t1.5,52.5,2.25" in lines


def test_one_kmeans_step_plain(trace):
    (it,) = kmeans.kmeans_fit(kmeans.instance_features(trace), SEEDS, iterations=1, anchor_weight=0.0)
    assert it.centroids[0] == pytest.approx((1.4, 8.0, 0.8))
    assert it.centroids[1] == pytest.approx((4 / 3, 60.0, 8 / 3))
    assert it.centroids[2] == SEEDS[2]


def test_tie_goes_to_lowest_cluster(trace):
    assigned = kmeans.assign_clusters(kmeans.instance_features(trace), SEEDS)
    i2 = assigned.where(F.col("instance_name") == "i2").first()
    assert i2.cluster_id == 0 and i2.distance == pytest.approx(10.0)
