"""Data quality: repeated rows, retried instances and validation summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parse import METRIC_PATTERN, TIME_PATTERN, is_blank, is_finite, is_status
from tickwise.operators.tasks import invalid_reason, is_valid
from tickwise.schema import TRACE_COLUMNS

TRACE_WIDTH = len(TRACE_COLUMNS)


def equal_rows_together(trace: DataFrame) -> DataFrame:
    """The trace dealt by all its columns, so that grouping equal rows needs no other shuffle.

    Nearly all rows differ.  Grouped before they are dealt, a task would hold all
    rows of its part of the file, which take many times their stored size.
    """
    return trace.select(*TRACE_COLUMNS).repartition(*TRACE_COLUMNS)


def distinct_instances(trace: DataFrame) -> DataFrame:
    """Each distinct row once (all eleven columns; NULLs compare equal)."""
    return equal_rows_together(trace).distinct()


def duplicate_instance_rows(trace: DataFrame) -> DataFrame:
    """Each row that occurs at least twice, with its number of copies."""
    return (
        equal_rows_together(trace).groupBy(*TRACE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def instance_retries(trace: DataFrame) -> DataFrame:
    """Instance names seen in more than one distinct row of the same task.

    Exact copies are removed first; the attempts per instance are then counted
    over distinct rows only.
    """
    attempts = distinct_instances(trace).groupBy("job_name", "task_name", "instance_name").agg(
        F.count("*").alias("attempts"),
        F.count_if(is_status(F.col("status"), "failed")).alias("failed_attempts"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )
    return attempts.where(F.col("attempts") >= 2)


def _missing_metric(name: str) -> Column:
    return ~is_finite(F.col(name))


#: The checks of the trace quality report, in report order.
TRACE_CHECKS = [
    "rows",
    "missing_time",
    "end_not_positive",
    "negative_start",
    "reversed",
    "zero_length",
    "no_cpu_avg",
    "no_cpu_max",
    "no_mem_avg",
    "no_mem_max",
    "no_machine",
    "no_task",
    "repeated",
]


def trace_quality_report(trace: DataFrame) -> DataFrame:
    """(check_name, row_count): rows meeting each check, all thirteen checks listed.

    The trace is grouped into its distinct rows once; every check, 'repeated'
    included, is counted over those and their numbers of copies.
    """
    reason = invalid_reason()
    machine = F.col("machine_id")
    checks = {
        "rows": F.lit(True),
        "missing_time": reason == "missing_time",
        "end_not_positive": reason == "end_not_positive",
        "negative_start": reason == "negative_start",
        "reversed": reason == "reversed",
        "zero_length": is_valid() & (F.col("start_time") == F.col("end_time")),
        "no_cpu_avg": _missing_metric("cpu_avg"),
        "no_cpu_max": _missing_metric("cpu_max"),
        "no_mem_avg": _missing_metric("mem_avg"),
        "no_mem_max": _missing_metric("mem_max"),
        "no_machine": machine.isNull() | (machine == ""),
        "no_task": F.col("task_name") == "",
    }
    groups = equal_rows_together(trace).groupBy(*TRACE_COLUMNS).agg(F.count("*").alias("copies"))
    counts = [F.coalesce(F.sum(F.when(met, F.col("copies"))), F.lit(0)).alias(name) for name, met in checks.items()]
    repeated = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated")
    pairs = ", ".join(f"'{name}', `{name}`" for name in TRACE_CHECKS)
    return groups.agg(*counts, repeated).selectExpr(f"stack({len(TRACE_CHECKS)}, {pairs}) as (check_name, row_count)")


def ingest_quality_report(lines: DataFrame) -> DataFrame:
    """Per delivered file: line counts that are blank, short, long or carry bad times or metrics."""
    fields = F.split(F.col("line"), ",", -1)
    n = F.size(fields)
    blank = is_blank(F.col("line"))

    def bad(index: int, pattern: str, finite: bool) -> Column:
        raw = F.get(fields, index)
        ok = raw.rlike(pattern)
        if finite:
            ok = ok & is_finite(F.when(ok, raw.try_cast("double")))
        else:
            ok = ok & F.when(ok, raw.try_cast("bigint")).isNotNull()
        return F.coalesce(raw.isNotNull() & (raw != "") & ~ok, F.lit(False))

    bad_time = bad(4, TIME_PATTERN, False) | bad(5, TIME_PATTERN, False)
    bad_metric = bad(7, METRIC_PATTERN, True)
    for i in (8, 9, 10):
        bad_metric = bad_metric | bad(i, METRIC_PATTERN, True)
    return lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(~blank & (n < TRACE_WIDTH)).alias("short_lines"),
        F.count_if(~blank & (n > TRACE_WIDTH)).alias("long_lines"),
        F.count_if(~blank & bad_time).alias("bad_time"),
        F.count_if(~blank & bad_metric).alias("bad_metric"),
    )
