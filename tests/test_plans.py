"""The physical plans stay JVM-side, push filters into the scan and never run an
ordered window over the raw series in one task."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tickwise.plans import load, peaks, tasks


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    """Cached copies of the input would replace the file scans these tests inspect."""
    spark.catalog.clearCache()


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def windows(text):
    """(partitioned, line) for every Window operator in a plan.

    A window prints its function list, then its partition list when it has one,
    then its order list.
    """
    found = []
    for line in text.splitlines():
        if "Window [" not in line:
            continue
        body = line.split("Window [", 1)[1]
        found.append((body.count("], [") >= 2, line.strip()))
    return found


QUERIES = [
    tasks.task_list_report,
    tasks.flag_stragglers,
    tasks.job_list_report,
    load.cluster_load_avg,
    load.machine_capacity_report,
    peaks.peak_report_avg,
    peaks.machine_load_peaks,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # A plan that goes on from a checkpoint starts with its rows instead of a file.
    assert "FileScan parquet" in text or "ExistingRDD" in text


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(tasks.task_list_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(start_time), IsNotNull(end_time)" in text
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "cpu_avg" not in read_schema and "machine_id" not in read_schema


def test_cluster_scans_are_bucketed(spark, small_dir):
    """Windows over the load series are partitioned by bucket; the unpartitioned
    ones run over bucket totals (one per ordered pass) and the final peak ranking."""
    text = plan_text(peaks.peak_report_avg(spark, small_dir))
    found = windows(text)
    partitioned = [line for ok, line in found if ok]
    unpartitioned = [line for ok, line in found if not ok]
    assert partitioned and all("_bucket" in line for line in partitioned)
    # The printed tree repeats shared subtrees, so count kinds rather than nodes.
    assert unpartitioned
    assert all("_ts_" in line or "_tm_" in line or "row_number()" in line for line in unpartitioned)
    assert any("row_number()" in line for line in unpartitioned)


def test_machine_scans_partition_by_machine(spark, small_dir):
    text = plan_text(peaks.machine_load_peaks(spark, small_dir))
    found = windows(text)
    assert found and all(ok for ok, _ in found)
    assert all("machine_id" in line for _, line in found)


def test_task_report_single_pass_over_rows(spark, small_dir):
    text = plan_text(tasks.task_list_report(spark, small_dir))
    assert text.count("FileScan parquet") == 1
    assert "partial_count" in text
