"""Command-line jobs: each reads a trace and writes one report folder.

    spark-submit --py-files tickwise.zip tickwise/plans/cli.py task-list INPUT OUTPUT
    ... job-list INPUT OUTPUT
    ... peaks    INPUT OUTPUT [--max]
    ... capacity INPUT OUTPUT
    ... kmeans   INPUT OUTPUT SEEDS [--iter N]
    ... seeds    INPUT OUTPUT [--clusters K]
    ... all      INPUT OUTPUT SEEDS
    ... ingest   INPUT TABLE CHECKPOINT

INPUT is a headerless CSV trace (file or folder) or a Parquet table whose path
ends in .parquet.  Reports are folders of text part files and are never
written over an existing folder.  The k-means job writes one folder per
iteration and, run again on the same output after a stop, resumes after the
last complete iteration.  Intermediate results go to the folder named by
`spark.checkpoint.dir`, or to OUTPUT.checkpoints if that is not set.
"""

from __future__ import annotations

import argparse
import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickwise.operators import capacity, jobs, kmeans, report_lines, tasks
from tickwise.plans.overview import build_reports
from tickwise.plans.peaks import ranked_cluster_peaks
from tickwise.sources.centroids import read_seed_file
from tickwise.sources.reports import write_lines
from tickwise.sources.storage import exists, materialize, publish, read_text, write_text
from tickwise.sources.trace import load_trace
from tickwise.streaming import reports as streaming


def _refuse_existing(spark: SparkSession, output: str) -> None:
    if exists(spark, output):
        raise FileExistsError(f"output folder {output} already exists")


def run_task_list(spark: SparkSession, input_path: str, output: str, factor: float = tasks.DEFAULT_FACTOR) -> None:
    _refuse_existing(spark, output)
    report = tasks.task_list(load_trace(spark, input_path), factor)
    write_lines(report_lines.task_lines(report), output)


def run_job_list(spark: SparkSession, input_path: str, output: str) -> None:
    _refuse_existing(spark, output)
    write_lines(report_lines.job_lines(jobs.job_list(load_trace(spark, input_path))), output)


def run_peaks(spark: SparkSession, input_path: str, output: str, metric: str = "avg") -> None:
    """Peaks in rank order; part files read in name order give the ranked list."""
    _refuse_existing(spark, output)
    ranked = ranked_cluster_peaks(load_trace(spark, input_path), metric)
    write_lines(report_lines.peak_lines(ranked).orderBy("peak_rank"), output)


def run_capacity(spark: SparkSession, input_path: str, output: str) -> None:
    _refuse_existing(spark, output)
    write_lines(report_lines.machine_lines(capacity.machine_cores(load_trace(spark, input_path))), output)


MANIFEST = "_kmeans.json"


def _iteration_dir(output: str, iteration: int) -> str:
    return f"{output}/{iteration}"


def _read_centroids(spark: SparkSession, folder: str) -> list[kmeans.Centroid]:
    lines = [r.value for r in spark.read.text(folder).collect()]
    by_id = {}
    for line in lines:
        cid, coords = line.split("\t")
        by_id[int(cid)] = tuple(float(v) for v in coords.split(","))
    return [by_id[i] for i in range(len(by_id))]


def run_kmeans(
    spark: SparkSession,
    input_path: str,
    output: str,
    seeds_path: str,
    iterations: int = 10,
    anchor_weight: float = 1.0,
) -> None:
    """Seeded k-means, one centroid folder `<output>/<i>` per iteration.

    A new run refuses an existing output folder, a finished one included.  A folder holding this job's
    manifest with the same settings is a stopped run: it resumes after the last
    iteration whose folder is complete (has _SUCCESS), from that iteration's
    written centroids, giving the same result as an uninterrupted run.
    """
    settings = {
        "input": input_path,
        "seeds": seeds_path,
        "iterations": iterations,
        "anchor_weight": anchor_weight,
    }
    manifest = f"{output}/{MANIFEST}"
    start, current = 0, None
    if exists(spark, output):
        if not exists(spark, manifest) or json.loads(read_text(spark, manifest)) != settings:
            raise FileExistsError(f"output folder {output} already exists and is not a stopped run of this job")
        done = [
            i
            for i in range(iterations)
            if exists(spark, f"{_iteration_dir(output, i)}/_SUCCESS")
        ]
        while start in done:
            start += 1
        if start > 0:
            current = _read_centroids(spark, _iteration_dir(output, start - 1))
    else:
        write_text(spark, manifest, json.dumps(settings))
    if current is None:
        current = read_seed_file(spark, seeds_path)
    if start >= iterations:
        raise FileExistsError(f"output folder {output} already holds this job's finished result")

    def write_iteration(it: kmeans.Iteration) -> None:
        folder = _iteration_dir(output, it.iteration)
        frame = kmeans.history_frame(spark, [it])
        lines = report_lines.centroid_lines(frame).orderBy("cluster_id").coalesce(1)
        # A folder without _SUCCESS is this job's own unfinished attempt at the iteration.
        mode = "overwrite" if exists(spark, folder) else "errorifexists"
        lines.select("line").write.mode(mode).text(folder)

    points = kmeans.instance_features(load_trace(spark, input_path))
    kmeans.kmeans_fit(
        points,
        current,
        iterations=iterations - start,
        anchor_weight=anchor_weight,
        start_iteration=start,
        on_iteration=write_iteration,
    )


def run_seeds(spark: SparkSession, input_path: str, output: str, clusters: int = 4) -> None:
    """Write starting centroids made from the trace: a text file that `kmeans` takes as its seeds."""
    if exists(spark, output):
        raise FileExistsError(f"output file {output} already exists")
    seeds = kmeans.generate_seeds(kmeans.instance_features(load_trace(spark, input_path)), clusters)
    write_text(spark, output, "\n".join(", ".join(map(repr, map(float, seed))) for seed in seeds))


def run_all(spark: SparkSession, input_path: str, output: str, seeds_path: str) -> None:
    """All five reports, each in its own folder under `output`, which appears once they are complete."""
    _refuse_existing(spark, output)
    reports = build_reports(load_trace(spark, input_path), read_seed_file(spark, seeds_path))
    draft = f"{output.rstrip('/')}.{uuid.uuid4().hex}.draft"
    write_lines(report_lines.task_lines(reports.tasks), f"{draft}/tasks")
    write_lines(report_lines.job_lines(reports.jobs), f"{draft}/jobs")
    write_lines(report_lines.peak_lines(reports.peaks).orderBy("peak_rank"), f"{draft}/peaks")
    write_lines(report_lines.machine_lines(reports.machines), f"{draft}/machines")
    lines = materialize(report_lines.centroid_lines(reports.centroids))
    for row in lines.select("iteration").distinct().orderBy("iteration").collect():
        step = lines.where(F.col("iteration") == row.iteration).orderBy("cluster_id").coalesce(1)
        write_lines(step, f"{draft}/centroids/{row.iteration}")
    publish(spark, draft, output)


def run_ingest(spark: SparkSession, input_path: str, table: str, checkpoint: str) -> None:
    """Append every line of the CSV files under `input_path` to the trace table, once.

    The files are read as a file stream: the checkpoint records which files were
    consumed, so a rerun after a stop appends only what is new.
    """
    lines = spark.readStream.text(input_path).select(F.col("value").alias("line"))
    streaming.trace_ingest(lines, table, checkpoint, keep=()).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickwise", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("task-list", "job-list", "capacity"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("peaks")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--max", action="store_true", help="use each instance's maximum CPU instead of its mean")
    p = sub.add_parser("kmeans")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("seeds")
    p.add_argument("--iter", type=int, default=10, dest="iterations")
    p = sub.add_parser("seeds")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--clusters", type=int, default=4)
    p = sub.add_parser("all")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("seeds")
    p = sub.add_parser("ingest")
    p.add_argument("input")
    p.add_argument("table")
    p.add_argument("checkpoint")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tickwise {args.command}").getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        # Beside the result: wherever that can be written, every executor can reach it.
        result = args.table if args.command == "ingest" else args.output
        spark.sparkContext.setCheckpointDir(f"{result.rstrip('/')}.checkpoints")
    if args.command == "task-list":
        run_task_list(spark, args.input, args.output)
    elif args.command == "job-list":
        run_job_list(spark, args.input, args.output)
    elif args.command == "capacity":
        run_capacity(spark, args.input, args.output)
    elif args.command == "peaks":
        run_peaks(spark, args.input, args.output, "max" if args.max else "avg")
    elif args.command == "kmeans":
        run_kmeans(spark, args.input, args.output, args.seeds, args.iterations)
    elif args.command == "seeds":
        run_seeds(spark, args.input, args.output, args.clusters)
    elif args.command == "all":
        run_all(spark, args.input, args.output, args.seeds)
    elif args.command == "ingest":
        run_ingest(spark, args.input, args.table, args.checkpoint)


if __name__ == "__main__":
    main()
