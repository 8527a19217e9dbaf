"""Streaming reports equal their batch reports however the input is batched,
and a restart from the checkpoint counts nothing twice."""

import os

import pytest

from tickwise.operators import capacity, jobs, load, tasks
from tickwise.plans import peaks as peak_plans
from tickwise.plans.tables import instances
from tickwise.sources.storage import read_latest
from tickwise.streaming import reports
from tickwise.streaming.stores import JobReportStore, MachineCoresStore, SilentTaskStore, TaskReportStore


def bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def trace(spark, small_dir):
    return instances(spark, small_dir).cache()


@pytest.fixture(scope="module")
def parts(trace, tmp_path_factory):
    """The trace split into five files, rows shuffled so late rows arrive in later files."""
    folder = tmp_path_factory.mktemp("parts")
    for i, piece in enumerate(trace.randomSplit([1.0] * 5, seed=7)):
        piece.coalesce(1).write.parquet(str(folder / f"part{i}"))
    files = []
    for i in range(5):
        sub = folder / f"part{i}"
        files += [str(sub / f) for f in sorted(os.listdir(sub)) if f.endswith(".parquet")]
    return files


def feed(spark, files, target):
    """Copy the given parquet files into the watched folder (made up for the test)."""
    os.makedirs(target, exist_ok=True)
    for f in files:
        with open(f, "rb") as src, open(os.path.join(target, os.path.basename(f) + ".parquet"), "wb") as dst:
            dst.write(src.read())


def stored(store):
    return lambda spark, table: store(spark, table).read()


def finished(trace):
    """Valid instances per minute of their end, counted row by row."""
    counts = {}
    for r in tasks.valid_instances(trace).collect():
        start = r.end_time // 60 * 60
        done, failed = counts.get(start, (0, 0))
        counts[start] = (done + 1, failed + (r.status.strip(" \t\r\n").lower() == "failed"))
    return sorted((start, start + 60, *n) for start, n in counts.items())


def silent(trace):
    """Tasks without a start or finish in the last 600 ticks, found run by run."""
    ended, started = {}, set()
    for r in trace.collect():
        run = (r.job_name, r.task_name, r.instance_name, r.start_time)
        if r.start_time is None or r.start_time < 0:
            continue
        if r.end_time and r.start_time <= r.end_time:
            ended[run] = max(r.end_time, ended.get(run, 0))
        if r.end_time == 0 and r.status.strip(" \t\r\n").lower() == "running":
            started.add(run)
    signs = {}
    for job, task, _, start in started - ended.keys():
        signs.setdefault((job, task), []).append(start)
    opened = {task: len(starts) for task, starts in signs.items()}
    for (job, task, _, _), end in ended.items():
        signs.setdefault((job, task), []).append(end)
    clock = max(ended.values())
    return sorted((*task, n, max(signs[task]), clock - max(signs[task])) for task, n in opened.items() if clock - max(signs[task]) >= 600)


CASES = {
    "silent_tasks": (reports.silent_tasks, stored(SilentTaskStore), silent),
    "job_list": (reports.job_list, stored(JobReportStore), lambda t: bag(jobs.job_list(t))),
    "task_list": (reports.task_list, stored(TaskReportStore), lambda t: bag(tasks.task_list(t))),
    "machine_cores": (reports.machine_cores, stored(MachineCoresStore), lambda t: bag(capacity.machine_cores(t))),
    "peak_report": (reports.peak_report, read_latest, lambda t: bag(peak_plans.ranked_cluster_peaks(t))),
    "cluster_load": (reports.cluster_load, read_latest, lambda t: bag(load.cluster_load(t))),
    "finished_per_minute": (reports.finished_per_minute, read_latest, finished),
}


@pytest.mark.parametrize("name", list(CASES))
def test_stream_with_restart_equals_batch(spark, trace, parts, tmp_path, name, monkeypatch):
    start, read, batch = CASES[name]
    monkeypatch.setattr(reports, "COMPACT_FROM", 4)
    inbox, table, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    feed(spark, parts[:2], inbox)
    start(reports.trace_stream(spark, inbox, files_per_batch=1), table, checkpoint).awaitTermination()
    # A second run on the same checkpoint after more files arrive: a restart.
    feed(spark, parts[2:], inbox)
    start(reports.trace_stream(spark, inbox, files_per_batch=1), table, checkpoint).awaitTermination()
    expected = batch(trace)
    assert bag(read(spark, table)) == expected
    # Running again with nothing new changes nothing.
    start(reports.trace_stream(spark, inbox), table, checkpoint).awaitTermination()
    assert bag(read(spark, table)) == expected
    # A new checkpoint can't go on with these results.
    with pytest.raises(FileExistsError):
        start(reports.trace_stream(spark, inbox), table, str(tmp_path / "other"))
    versions = [p for p in (tmp_path / "out").iterdir() if p.name.startswith("version=")]
    assert len(versions) <= 4
