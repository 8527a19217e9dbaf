"""The command-line jobs write their report folders in the documented layouts."""

import json
import os
import shutil
import subprocess
import sys

import pytest

from tests.test_golden import GOLDEN
from tickwise.plans import cli
from tickwise.plans.ingest import read_stored_trace
from tickwise.sources.trace import load_trace


@pytest.fixture()
def trace_file(tmp_path):
    path = tmp_path / "trace.csv"
    path.write_text(GOLDEN.strip() + "\n")
    return str(path)


def read_lines(spark, folder):
    return [r.value for r in spark.read.text(folder).collect()]


def test_reports(spark, tmp_path, trace_file):
    cli.run_task_list(spark, trace_file, str(tmp_path / "tasks"))
    assert "t1 -> j1 : \t4 ; 3 ; 1" in read_lines(spark, str(tmp_path / "tasks"))
    cli.run_job_list(spark, trace_file, str(tmp_path / "jobs"))
    assert sorted(read_lines(spark, str(tmp_path / "jobs"))) == ["j1\t2 ; 4", "j2\t3 ; 5", "j3\t1 ; 1"]
    cli.run_peaks(spark, trace_file, str(tmp_path / "peaks"))
    assert read_lines(spark, str(tmp_path / "peaks")) == ["9\t100.0;4", "29\t80.0;11"]
    cli.run_peaks(spark, trace_file, str(tmp_path / "peaks_max"), "max")
    assert read_lines(spark, str(tmp_path / "peaks_max")) == ["9\t370.0;4"]
    cli.run_capacity(spark, trace_file, str(tmp_path / "cores"))
    assert sorted(read_lines(spark, str(tmp_path / "cores"))) == ["m1\t3", "m2\t1", "m3\t0"]


def test_refuses_existing_output(spark, tmp_path, trace_file):
    out = tmp_path / "exists"
    out.mkdir()
    with pytest.raises(FileExistsError):
        cli.run_job_list(spark, trace_file, str(out))


def test_kmeans_layout_and_resume(spark, tmp_path, trace_file):
    seeds = tmp_path / "seeds.txt"
    seeds.write_text("2, 10, 1\n2, 30, 1\n500, 500, 500")
    full = str(tmp_path / "full")
    cli.run_kmeans(spark, trace_file, full, str(seeds), iterations=4)
    assert "1\t1.5,52.5,2.25" in read_lines(spark, f"{full}/0")
    # A run stopped after two complete iterations and part of the third: the
    # manifest, folders 0 and 1, and a third folder without _SUCCESS.
    resumed = tmp_path / "resumed"
    resumed.mkdir()
    shutil.copy(f"{full}/_kmeans.json", resumed / "_kmeans.json")
    shutil.copytree(f"{full}/0", resumed / "0")
    shutil.copytree(f"{full}/1", resumed / "1")
    (resumed / "2").mkdir()
    (resumed / "2" / "part-00000-unfinished.txt").write_text("0\t9,9,9\n")
    resumed = str(resumed)
    cli.run_kmeans(spark, trace_file, resumed, str(seeds), iterations=4)
    for i in range(4):
        assert sorted(read_lines(spark, f"{resumed}/{i}")) == sorted(read_lines(spark, f"{full}/{i}"))
    with pytest.raises(FileExistsError):
        cli.run_kmeans(spark, trace_file, full, str(seeds), iterations=5)
    # A finished result is refused too, even with the same settings.
    with pytest.raises(FileExistsError):
        cli.run_kmeans(spark, trace_file, full, str(seeds), iterations=4)


def test_ingest_appends_each_line_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text(GOLDEN.strip() + "\n")
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    cli.run_ingest(spark, str(inbox), table, ck)
    (inbox / "b.csv").write_text("z1,t1,j4,ok,1,2,m1,1,1,1,1\n\n")
    cli.run_ingest(spark, str(inbox), table, ck)
    cli.run_ingest(spark, str(inbox), table, ck)
    assert spark.read.parquet(table).count() == 11


def test_deliveries_with_own_checkpoints_stay(spark, tmp_path):
    table = str(tmp_path / "table")
    for name in ("a", "b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines.csv").write_text(f"{name},t1,j4,ok,1,2,m1,1,1,1,1\n")
        cli.run_ingest(spark, str(tmp_path / name), table, str(tmp_path / f"{name}-checkpoint"))
    assert sorted(r.instance_name for r in read_stored_trace(spark, table).collect()) == ["a", "b"]


def test_blank_delivery_gives_no_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "blank.csv").write_text("\n  \n\n")
    cli.run_ingest(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck"))
    assert read_stored_trace(spark, str(tmp_path / "table")).collect() == []


def test_plain_table_is_refused_before_writing(spark, tmp_path, trace_file):
    table = str(tmp_path / "trace.parquet")
    load_trace(spark, trace_file).write.parquet(table)
    rows = spark.read.parquet(table).count()
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "more.csv").write_text("z,t1,j4,ok,1,2,m1,1,1,1,1\n")
    with pytest.raises(FileExistsError):
        cli.run_ingest(spark, str(tmp_path / "in"), table, str(tmp_path / "ck"))
    assert spark.read.parquet(table).count() == rows


def test_commands_run_without_any_configuration(tmp_path, trace_file):
    """Each command in a Spark of its own, with no checkpoint folder set."""
    seeds = tmp_path / "seeds.txt"
    seeds.write_text("2, 10, 1\n2, 30, 1")
    commands = [["task-list"], ["job-list"], ["peaks"], ["peaks", "--max"], ["capacity"], ["kmeans", str(seeds), "--iter", "2"], ["all", str(seeds)], ["seeds"]]
    script = "import json, sys\nfrom tickwise.plans.cli import main\nfor c in json.loads(sys.argv[1]): main(c)"
    calls = [[c[0], trace_file, str(tmp_path / f"out{i}"), *c[1:]] for i, c in enumerate(commands)]
    (tmp_path / "in").mkdir()
    shutil.copy(trace_file, tmp_path / "in")
    calls.append(["ingest", str(tmp_path / "in"), str(tmp_path / "out8"), str(tmp_path / "ck")])
    env = os.environ | {"PYTHONPATH": os.getcwd(), "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    subprocess.run([sys.executable, "-c", script, json.dumps(calls)], check=True, env=env, capture_output=True)
    assert all((tmp_path / f"out{i}").is_dir() for i in range(9) if i != 7)
    assert len((tmp_path / "out7").read_text().splitlines()) == 4
    parts = {p.name for p in (tmp_path / "out6").iterdir()}
    assert parts == {"tasks", "jobs", "peaks", "machines", "centroids"}
