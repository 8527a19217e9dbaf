"""Stored reports kept current as new trace rows arrive.

A store is a folder with three parts:

  stats    mergeable statistics of each source (a delivery or a stream's batch),
           small next to its trace rows
  report   for each addition, the new report rows of the keys it touched; the
           newest row of a key counts, so older files are never rewritten
  state    for each addition, a small file that lists the statistics and report
           folders in force; it is written last, so a stopped addition leaves
           the report as it was

Adding a source again replaces what it brought before, all of it.  `compact`
merges the folders once there are many.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.exact import EXACT_TYPE
from tickwise.functions.parse import is_status
from tickwise.operators import jobs, load, tasks
from tickwise.operators.capacity import cores_from_segments
from tickwise.schema import TASK_KEY
from tickwise.sources.storage import delete, list_children, read_text, write_text

#: The source that holds merged statistics, which can't be replaced any more.
MERGED = ""


class ReportStore:
    """Shared mechanics; subclasses define the statistics and the report."""

    key: list[str]
    stats_schema: str
    report_schema: str

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made: set[str] = set()
        self._unused: set[str] = set()

    def statistics(self, rows: DataFrame) -> DataFrame:
        """Statistics of trace rows."""
        raise NotImplementedError

    def merge(self, stats: DataFrame) -> DataFrame:
        """One table of statistics from those of several sources."""
        raise NotImplementedError

    def report_from(self, stats: DataFrame) -> DataFrame:
        """Report rows from merged statistics."""
        raise NotImplementedError

    def _state(self) -> tuple[int, dict]:
        names = sorted(n for n in list_children(self.spark, f"{self.path}/state") if n.endswith(".json"))
        if not names:
            return 0, {"sources": {}, "reports": []}
        return int(names[-1].removesuffix(".json")), json.loads(read_text(self.spark, f"{self.path}/state/{names[-1]}"))

    def _write_state(self, number: int, state: dict) -> None:
        write_text(self.spark, f"{self.path}/state/{number:010d}.json", json.dumps(state))

    def _write(self, df: DataFrame, part: str) -> str:
        name = f"{part}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{name}")
        self._made.add(name)
        return name

    def _read(self, names: Collection[str], schema: str) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{name}" for name in names))

    def add(self, rows: DataFrame, source: str) -> None:
        """Bring the report up to date with trace `rows`, which replace those added under the same name before."""
        number, state = self._state()
        before = state["sources"].get(source)
        new = self._write(self.statistics(rows), "stats")
        sources = state["sources"] | {source: new}
        touched = self._read([new, *([before] if before else [])], self.stats_schema).select(self.key).distinct()
        stats = self._read(sources.values(), self.stats_schema).join(touched, self.key, "left_semi")
        report = touched.join(self.report_from(self.merge(stats)).withColumn("present", F.lit(True)), self.key, "left")
        written = self._write(report.withColumn("addition", F.lit(number + 1)), "report")
        self._write_state(number + 1, {"sources": sources, "reports": [*state["reports"], written]})

    def read(self) -> DataFrame:
        """The report: the newest row of each key, without keys that have no rows any more."""
        return self._newest(self._state()[1]["reports"])

    def _newest(self, reports: Collection[str]) -> DataFrame:
        columns = self.spark.createDataFrame([], self.report_schema).columns
        rows = self._read(reports, f"{self.report_schema}, present boolean, addition int")
        values = [c for c in columns if c not in self.key]
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*values, "present"), "addition").alias("newest"))
        return newest.where("newest.present").select(*self.key, *(F.col(f"newest.{c}").alias(c) for c in values)).select(columns)

    def compact(self, replaceable: Collection[str] = ()) -> None:
        """Merge the report's folders, and the statistics of all sources but those named in `replaceable`.

        Folders that this object wrote and that fell out of use at the call
        before are deleted; reports read earlier than that can't be used any more.
        """
        number, state = self._state()
        kept = {name: folder for name, folder in state["sources"].items() if name in replaceable}
        merged = [folder for name, folder in state["sources"].items() if name not in kept]
        sources = kept | ({MERGED: self._write(self.merge(self._read(merged, self.stats_schema)), "stats")} if merged else {})
        rows = self._newest(state["reports"]).withColumns({"present": F.lit(True), "addition": F.lit(number + 1)})
        self._write_state(number + 1, {"sources": sources, "reports": [self._write(rows, "report")]})
        for name in self._unused:
            delete(self.spark, f"{self.path}/{name}")
        self._unused = {*merged, *state["reports"]} & self._made
        self._made -= self._unused

    def folders(self) -> int:
        """How many folders the next reader has to open."""
        state = self._state()[1]
        return len(state["sources"]) + len(state["reports"])


class TaskReportStore(ReportStore):
    """The task report (span, valid instances, stragglers per task).

    The statistics are each task's duration histogram, which gives spans, counts
    and stragglers under the merged mean without the old trace rows.
    """

    key = TASK_KEY
    stats_schema = "job_name string, task_name string, duration bigint, n bigint, first_start bigint, last_end bigint"
    report_schema = (
        "job_name string, task_name string, task_duration bigint, instance_count bigint, straggler_count bigint"
    )

    def __init__(self, spark: SparkSession, path: str, factor: float = tasks.DEFAULT_FACTOR):
        super().__init__(spark, path)
        self.factor = factor

    def statistics(self, rows: DataFrame) -> DataFrame:
        return tasks.duration_histogram(tasks.valid_instances(rows))

    def merge(self, stats: DataFrame) -> DataFrame:
        return stats.groupBy(*TASK_KEY, "duration").agg(
            F.sum("n").alias("n"), F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end")
        )

    def report_from(self, stats: DataFrame) -> DataFrame:
        return tasks.task_list_from_histogram(stats, self.factor)


class JobReportStore(ReportStore):
    """The job report (distinct tasks and rows per job) from each task's number of rows."""

    key = ["job_name"]
    stats_schema = "job_name string, task_name string, instance_count bigint"
    report_schema = "job_name string, task_count bigint, instance_count bigint"

    def statistics(self, rows: DataFrame) -> DataFrame:
        return jobs.instances_per_task(rows)

    def merge(self, stats: DataFrame) -> DataFrame:
        return stats.groupBy(*TASK_KEY).agg(F.sum("instance_count").alias("instance_count"))

    def report_from(self, stats: DataFrame) -> DataFrame:
        return jobs.job_list_from_task_counts(stats)


class SilentTaskStore(ReportStore):
    """Tasks with runs still open that have shown no start or finish for `least` ticks.

    The clock is the last finish of any task, so a task falls silent without a
    record of its own: the stored report has every task's last sign, and reading it
    compares that with the clock.  The statistics are each run's state, because a
    finish may arrive before the row that shows the run open.
    """

    key = TASK_KEY
    stats_schema = "job_name string, task_name string, instance_name string, start_time bigint, shown_open boolean, last_end bigint"
    report_schema = "job_name string, task_name string, open_count bigint, last_sign bigint, last_end bigint"

    def __init__(self, spark: SparkSession, path: str, least: int = 600):
        super().__init__(spark, path)
        self.least = least

    def statistics(self, rows: DataFrame) -> DataFrame:
        started = F.coalesce((F.col("start_time") >= 0) & (F.col("end_time") == 0) & is_status(F.col("status"), "running"), F.lit(False))
        ends = F.when(tasks.is_valid(), F.col("end_time"))
        runs = rows.select(*TASK_KEY, "instance_name", "start_time", started.alias("shown_open"), ends.alias("last_end"))
        return self.merge(runs.where("shown_open OR last_end IS NOT NULL"))

    def merge(self, stats: DataFrame) -> DataFrame:
        return stats.groupBy(*TASK_KEY, "instance_name", "start_time").agg(
            F.max("shown_open").alias("shown_open"), F.max("last_end").alias("last_end")
        )

    def report_from(self, stats: DataFrame) -> DataFrame:
        is_open = F.col("last_end").isNull()
        return stats.groupBy(*TASK_KEY).agg(
            F.count_if(is_open).alias("open_count"),
            F.max(F.when(is_open, F.col("start_time")).otherwise(F.col("last_end"))).alias("last_sign"),
            F.max("last_end").alias("last_end"),
        )

    def read(self) -> DataFrame:
        """(job_name, task_name, open_count, last_sign, silent_ticks) of the tasks that are silent now."""
        rows = super().read()
        clock = rows.agg(F.max("last_end")).first()[0]
        silent = rows.withColumn("silent_ticks", F.lit(clock).cast("bigint") - F.col("last_sign")).drop("last_end")
        return silent.where((F.col("open_count") > 0) & (F.col("silent_ticks") >= self.least))


class MachineCoresStore(ReportStore):
    """The capacity report (peak load and cores per machine) from each machine's load changes."""

    key = ["machine_id"]
    stats_schema = f"machine_id string, tick bigint, d_load {EXACT_TYPE}, d_active bigint"
    report_schema = "machine_id string, peak_load double, cores bigint"

    def statistics(self, rows: DataFrame) -> DataFrame:
        return load.load_changes(load.cpu_intervals(rows, "max"), self.key)

    def merge(self, stats: DataFrame) -> DataFrame:
        return load.sum_changes(stats, self.key)

    def report_from(self, stats: DataFrame) -> DataFrame:
        return cores_from_segments(load.segments_from_changes(stats, self.key, width=None))
