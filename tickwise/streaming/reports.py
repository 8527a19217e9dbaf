"""Streaming versions of the trace reports.

Every function takes a streaming DataFrame of trace rows, a result table path
and a checkpoint path, and returns the started StreamingQuery.

Reports with a row per task, job or machine are kept in report stores
(tickwise.streaming.stores): a batch writes new rows only for the keys it
touches, and the report is read with the store's `read`.  Cluster-wide series
are bounded by the clock; their state is in Spark's state store and every batch
writes the whole series as a new version, read with
tickwise.sources.storage.read_latest.

Late records need no special handling: no group is ever closed, so a record
changes its tick or task however late it arrives.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwise.functions.parse import is_status
from tickwise.operators import load, peaks, tasks
from tickwise.schema import TRACE_LINES_SCHEMA, TRACE_SCHEMA
from tickwise.sources.storage import delete, exists, list_children, read_text, version_path, write_version
from tickwise.sources.trace import parse_trace_lines
from tickwise.streaming.stores import JobReportStore, MachineCoresStore, ReportStore, SilentTaskStore, TaskReportStore


def trace_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Trace rows from Parquet files arriving under `path` (a folder or a glob)."""
    reader = spark.readStream.schema(TRACE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def lines_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw (file_name, line_no, line) rows from Parquet files arriving under `path`."""
    reader = spark.readStream.schema(TRACE_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _refuse_foreign(spark: SparkSession, table: str, checkpoint: str) -> None:
    """A new checkpoint counts from the start, so it can't go on with another one's results."""
    if exists(spark, table) and not exists(spark, f"{checkpoint}/metadata"):
        raise FileExistsError(f"{table} holds the results of another checkpoint than {checkpoint}")


def _run(
    state: DataFrame,
    report: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Keep `state` in the state store; after each batch store report(state) as a new version.

    Of the versions that this query wrote, the newest two stay.
    """
    spark = state.sparkSession
    _refuse_foreign(spark, table, checkpoint)
    written: list[int] = []

    def store(batch: DataFrame, batch_id: int) -> None:
        write_version(report(batch), table, batch_id)
        written.append(batch_id)
        while len(written) > 2:
            delete(spark, version_path(table, written.pop(0)))

    return _start(state.writeStream.outputMode("complete").foreachBatch(store), checkpoint, available_now)


#: Folders in a report store from which a batch compacts it first.
COMPACT_FROM = 32


def _keep(stream: DataFrame, store: ReportStore, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Add every batch to a report store under its own number, so that a replayed batch replaces itself."""
    _refuse_foreign(store.spark, store.path, checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        if store.folders() >= COMPACT_FROM:
            # Only the batch at hand can still be replayed.
            store.compact(replaceable=[str(batch_id)])
        store.add(batch, str(batch_id))

    return _start(stream.writeStream.foreachBatch(add), checkpoint, available_now)


def job_list(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The job report, kept in a JobReportStore."""
    return _keep(stream, JobReportStore(stream.sparkSession, table), checkpoint, available_now)


def task_list(
    stream: DataFrame, table: str, checkpoint: str, factor: float = tasks.DEFAULT_FACTOR, available_now: bool = True
) -> StreamingQuery:
    """The task report, kept in a TaskReportStore; stragglers are judged against the mean over all rows seen so far."""
    return _keep(stream, TaskReportStore(stream.sparkSession, table, factor), checkpoint, available_now)


def silent_tasks(stream: DataFrame, table: str, checkpoint: str, least: int = 600, available_now: bool = True) -> StreamingQuery:
    """Tasks with open runs and no sign of life for `least` ticks, kept in a SilentTaskStore."""
    return _keep(stream, SilentTaskStore(stream.sparkSession, table, least), checkpoint, available_now)


def machine_cores(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-machine core estimates, kept in a MachineCoresStore."""
    return _keep(stream, MachineCoresStore(stream.sparkSession, table), checkpoint, available_now)


def _cluster_changes(stream: DataFrame, metric: str) -> DataFrame:
    return load.sum_changes(load.change_rows(load.cpu_intervals(stream, metric)))


def cluster_load(stream: DataFrame, table: str, checkpoint: str, metric: str = "avg", available_now: bool = True) -> StreamingQuery:
    """The cluster load series: state is the net load change per tick."""

    def report(changes: DataFrame) -> DataFrame:
        ticks = load.segments_to_ticks(load.segments_from_changes(changes))
        return ticks.select("tick", F.col("load").cast("double").alias("cpu_load"))

    return _run(_cluster_changes(stream, metric), report, table, checkpoint, available_now)


def peak_report(stream: DataFrame, table: str, checkpoint: str, metric: str = "avg", available_now: bool = True) -> StreamingQuery:
    """The ranked peak report, recomputed from the per-tick change state after each batch."""

    def report(changes: DataFrame) -> DataFrame:
        segments = load.segments_from_changes(changes)
        found = peaks.detect_peaks(peaks.segment_probe_ticks(segments))
        return peaks.rank_peaks(peaks.with_double_usage(found))

    return _run(_cluster_changes(stream, metric), report, table, checkpoint, available_now)


def finished_per_minute(
    stream: DataFrame, table: str, checkpoint: str, window_ticks: int = 60, available_now: bool = True
) -> StreamingQuery:
    """Valid instances finishing in each window of the trace clock, and how many failed."""
    valid = tasks.valid_instances(stream)
    start = F.expr(f"end_time - pmod(end_time, {int(window_ticks)}L)")
    state = valid.groupBy(start.alias("window_start")).agg(
        F.count("*").alias("finished"),
        F.count_if(is_status(F.col("status"), "failed")).alias("failed"),
    )

    def report(windows: DataFrame) -> DataFrame:
        return windows.select(
            "window_start",
            (F.col("window_start") + F.lit(window_ticks)).alias("window_end"),
            "finished",
            "failed",
        )

    return _run(state, report, table, checkpoint, available_now)


#: The partition column of a stored trace: which delivery brought a row.
INGEST_BATCH = "ingest_batch"


def refuse_plain_table(spark: SparkSession, table: str) -> None:
    """A table without delivery partitions would lose sight of its rows once it gets one."""
    own = (f"{INGEST_BATCH}=", "_", ".")
    if any(not name.startswith(own) for name in list_children(spark, table)):
        raise FileExistsError(f"{table} is not a stored trace with {INGEST_BATCH} partitions; ingest into a new table")


def append_trace(rows: DataFrame, table: str, batch: str) -> None:
    """Write rows as the partition `ingest_batch=batch` of a stored trace; the same batch again replaces only itself."""
    (
        rows.withColumn(INGEST_BATCH, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(INGEST_BATCH)
        .parquet(table)
    )


def trace_ingest(
    lines: DataFrame, table: str, checkpoint: str, keep: tuple[str, ...] = ("file_name", "line_no"), available_now: bool = True
) -> StreamingQuery:
    """Parse raw lines as they arrive and append typed rows to a stored trace table.

    Each micro-batch is a partition of its own, named by the checkpoint's lasting
    query id and the batch number: a batch replayed after a restart replaces only
    itself, and deliveries with other checkpoints stay.
    """
    spark = lines.sparkSession
    refuse_plain_table(spark, table)
    parsed = parse_trace_lines(lines, keep)

    def append(batch: DataFrame, batch_id: int) -> None:
        query = json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]
        append_trace(batch, table, f"{query}-{batch_id}")

    return _start(parsed.writeStream.foreachBatch(append), checkpoint, available_now)
