"""Appending delivered raw trace lines to a stored trace table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans.quality import READ_TRACE_SQL
from tickwise.plans.streams import stream_path
from tickwise.plans.tables import instances, table_path
from tickwise.schema import TRACE_COLUMNS, TRACE_SCHEMA
from tickwise.sources.storage import new_run_dir
from tickwise.streaming import reports


def read_stored_trace(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a stored trace, whichever delivery brought them."""
    return spark.read.schema(TRACE_SCHEMA).parquet(table).select(*TRACE_COLUMNS)


TRACE_INGEST_SQL = f"""
SELECT instance_name, task_name, job_name, status, start_time, end_time, machine_id,
       cpu_avg, cpu_max, mem_avg, mem_max FROM instances
UNION ALL
SELECT instance_name, task_name, job_name, status, start_time, end_time, machine_id,
       cpu_avg, cpu_max, mem_avg, mem_max FROM ({READ_TRACE_SQL})
"""


def trace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trace after appending every parsed `trace_lines` row to `instances`.

    The existing rows are stored first; the lines are then ingested as a file
    stream whose checkpoint makes a rerun append each line exactly once.
    """
    run = new_run_dir(spark, "trace_ingest")
    table = f"{run}/table"
    reports.append_trace(instances(spark, data_dir), table, "initial")
    lines = reports.lines_stream(spark, stream_path(table_path(data_dir, "trace_lines")))
    reports.trace_ingest(lines, table, f"{run}/checkpoint", keep=()).awaitTermination()
    return read_stored_trace(spark, table)
