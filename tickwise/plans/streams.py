"""Streaming reports over a data folder, run until the stored tables are consumed.

The `instances` and `trace_lines` tables are read as file streams.  Each call
keeps its checkpoint and result table in a fresh folder under the shared
folder (spark.checkpoint.dir) and returns the stored result after the last
micro-batch.
"""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwise.plans.tables import table_path
from tickwise.plans.tasks import VALID_INSTANCES_SQL
from tickwise.schema import TRACE_LINES_SCHEMA, TRACE_SCHEMA
from tickwise.sources.storage import exists, new_run_dir, read_latest
from tickwise.streaming import reports
from tickwise.streaming.stores import JobReportStore, MachineCoresStore, ReportStore, SilentTaskStore, TaskReportStore

LOAD_SCHEMA = "tick bigint, cpu_load double"
WINDOWS_SCHEMA = "window_start bigint, window_end bigint, finished bigint, failed bigint"
PEAKS_SCHEMA = "peak_rank bigint, peak_start bigint, usage double, duration bigint"

FINISHED_PER_MINUTE_SQL = f"""
SELECT end_time - (end_time % 60) AS window_start, end_time - (end_time % 60) + 60 AS window_end,
       COUNT(*) AS finished,
       COUNT(*) FILTER (WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))) = 'failed') AS failed
FROM ({VALID_INSTANCES_SQL}) GROUP BY 1, 2
"""

STREAM_SILENT_TASKS_SQL = f"""
WITH v AS ({VALID_INSTANCES_SQL}),
r AS (
  SELECT DISTINCT job_name, task_name, instance_name, start_time FROM instances
  WHERE start_time >= 0 AND end_time = 0 AND lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))) = 'running'
),
o AS (SELECT * FROM r ANTI JOIN v USING (job_name, task_name, instance_name, start_time)),
s AS (
  SELECT job_name, task_name, 1 AS is_open, start_time AS sign FROM o
  UNION ALL SELECT job_name, task_name, 0, end_time FROM v
),
t AS (SELECT job_name, task_name, CAST(SUM(is_open) AS BIGINT) AS open_count, MAX(sign) AS last_sign FROM s GROUP BY ALL)
SELECT *, (SELECT MAX(end_time) FROM v) - last_sign AS silent_ticks
FROM t WHERE open_count > 0 AND (SELECT MAX(end_time) FROM v) - last_sign >= 600
"""


def stream_path(path: str) -> str:
    """A path the file stream source accepts for `path`.

    The source watches a folder or a glob; a stored table that is a single file
    is named through a glob matching only that file.
    """
    if path.endswith("/") or not path.endswith(".parquet"):
        return path
    head, last = path[:-1], path[-1]
    return _glob.escape(head) + f"[{last}]"


def _consume(spark: SparkSession, name: str, start, schema: str) -> DataFrame:
    run = new_run_dir(spark, name)
    table = f"{run}/report"
    start(f"{run}/checkpoint", table).awaitTermination()
    return read_latest(spark, table, schema)


def _consume_store(spark: SparkSession, data_dir: str, name: str, start, store: type[ReportStore]) -> DataFrame:
    run = new_run_dir(spark, name)
    start(_instances(spark, data_dir), f"{run}/report", f"{run}/checkpoint").awaitTermination()
    return store(spark, f"{run}/report").read()


def _instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trace_stream(spark, stream_path(table_path(data_dir, "instances")))


def stream_job_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consume_store(spark, data_dir, "stream_job_list", reports.job_list, JobReportStore)


def stream_task_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consume_store(spark, data_dir, "stream_task_list", reports.task_list, TaskReportStore)


def stream_silent_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consume_store(spark, data_dir, "stream_silent_tasks", reports.silent_tasks, SilentTaskStore)


def stream_cluster_load_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consume(
        spark, "stream_cluster_load_avg",
        lambda ck, out: reports.cluster_load(_instances(spark, data_dir), out, ck), LOAD_SCHEMA,
    )


def stream_machine_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consume_store(spark, data_dir, "stream_machine_cores", reports.machine_cores, MachineCoresStore)


def stream_finished_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consume(
        spark, "stream_finished_per_minute",
        lambda ck, out: reports.finished_per_minute(_instances(spark, data_dir), out, ck), WINDOWS_SCHEMA,
    )


def stream_peak_report_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return _consume(
        spark, "stream_peak_report_avg",
        lambda ck, out: reports.peak_report(_instances(spark, data_dir), out, ck), PEAKS_SCHEMA,
    )


def stream_trace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream_trace_ingest")
    lines = reports.lines_stream(spark, stream_path(table_path(data_dir, "trace_lines")))
    reports.trace_ingest(lines, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    schema = StructType([*TRACE_LINES_SCHEMA.fields[:2], *TRACE_SCHEMA.fields])
    if not exists(spark, f"{run}/table"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{run}/table").select(schema.names)
