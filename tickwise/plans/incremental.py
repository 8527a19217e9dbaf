"""The task and job reports, stored once and then upserted with newly delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans.ingest import TRACE_INGEST_SQL
from tickwise.plans.tables import instances, trace_lines
from tickwise.plans.tasks import JOB_LIST_REPORT_SQL, TASK_LIST_REPORT_SQL
from tickwise.sources.storage import new_run_dir
from tickwise.sources.trace import parse_trace_lines
from tickwise.streaming.stores import JobReportStore, TaskReportStore

TASK_LIST_INCREMENTAL_SQL = f"WITH instances AS ({TRACE_INGEST_SQL}) SELECT * FROM ({TASK_LIST_REPORT_SQL})"
JOB_LIST_INCREMENTAL_SQL = f"WITH instances AS ({TRACE_INGEST_SQL}) SELECT * FROM ({JOB_LIST_REPORT_SQL})"


def _new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trace_lines(trace_lines(spark, data_dir), keep=())


def task_list_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task report over `instances`, then upserted with the parsed `trace_lines` rows."""
    store = TaskReportStore(spark, new_run_dir(spark, "task_list_incremental"))
    store.add(instances(spark, data_dir), "instances")
    store.add(_new_rows(spark, data_dir), "trace_lines")
    return store.read()


def job_list_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job report over `instances`, then upserted with the parsed `trace_lines` rows."""
    store = JobReportStore(spark, new_run_dir(spark, "job_list_incremental"))
    store.add(instances(spark, data_dir), "instances")
    store.add(_new_rows(spark, data_dir), "trace_lines")
    return store.read()
