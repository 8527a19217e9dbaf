"""Task timing: validity, per-task statistics, stragglers and the task report.

A row is valid for task timing when both times are present, end_time > 0,
start_time >= 0 and start_time <= end_time; its duration is end - start (zero
stays).  A task is (job_name, task_name).  An instance is a straggler when its
duration is strictly greater than factor * (S / n), S the integer sum of the
task's valid durations and n their count, evaluated in doubles in that order.

Scale: a task may hold a large share of all rows, so no window is partitioned
by task over raw rows.  The task report works on the per-task duration
histogram (job, task, duration) -> count, a partial aggregate whose size per
task is bounded by the number of distinct durations, not by the row count.
Per-row outputs join each row to its task's statistics.  Both sides of that join
are shuffled for it alone, which lets adaptive execution split the partition of
a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schema import TASK_KEY, TRACE_COLUMNS

DEFAULT_FACTOR = 1.2


def is_valid(start: Column | None = None, end: Column | None = None) -> Column:
    start = F.col("start_time") if start is None else start
    end = F.col("end_time") if end is None else end
    return start.isNotNull() & end.isNotNull() & (end > 0) & (start >= 0) & (start <= end)


def valid_instances(trace: DataFrame) -> DataFrame:
    """Rows usable for task timing, all columns kept, plus `duration`."""
    return trace.where(is_valid()).withColumn("duration", F.col("end_time") - F.col("start_time"))


def invalid_reason() -> Column:
    """The first validity test a row fails, or NULL for a valid row."""
    start, end = F.col("start_time"), F.col("end_time")
    return (
        F.when(start.isNull() | end.isNull(), "missing_time")
        .when(end <= 0, "end_not_positive")
        .when(start < 0, "negative_start")
        .when(start > end, "reversed")
    )


def invalid_instances(trace: DataFrame) -> DataFrame:
    """Rows rejected by task timing, unchanged, with the first `reason` they fail."""
    return trace.select(*TRACE_COLUMNS, invalid_reason().alias("reason")).where(F.col("reason").isNotNull())


def duration_histogram(valid: DataFrame) -> DataFrame:
    """(job, task, duration, n, first_start, last_end) over valid rows."""
    return valid.groupBy(*TASK_KEY, "duration").agg(
        F.count("*").alias("n"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


def task_stats(trace: DataFrame) -> DataFrame:
    """Per task: first_start, last_end, task_duration, instance_count, avg_duration."""
    agg = valid_instances(trace).groupBy(*TASK_KEY).agg(
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.count("*").alias("instance_count"),
        F.sum("duration").alias("_sum"),
    )
    return agg.select(
        *TASK_KEY,
        "first_start",
        "last_end",
        (F.col("last_end") - F.col("first_start")).alias("task_duration"),
        "instance_count",
        (F.col("_sum").cast("double") / F.col("instance_count").cast("double")).alias("avg_duration"),
    )


def straggler_threshold(total: Column, count: Column, factor: float) -> Column:
    return F.lit(float(factor)) * (total.cast("double") / count.cast("double"))


def task_list_from_histogram(hist: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """The task report from a duration histogram (see duration_histogram)."""
    task = Window.partitionBy(*TASK_KEY)
    with_mean = hist.select(
        "*",
        F.sum(F.col("duration") * F.col("n")).over(task).alias("_s"),
        F.sum("n").over(task).alias("_n"),
    )
    is_straggler = F.col("duration") > straggler_threshold(F.col("_s"), F.col("_n"), factor)
    return with_mean.groupBy(*TASK_KEY).agg(
        (F.max("last_end") - F.min("first_start")).alias("task_duration"),
        F.sum("n").alias("instance_count"),
        F.coalesce(F.sum(F.when(is_straggler, F.col("n"))), F.lit(0)).cast("bigint").alias("straggler_count"),
    )


def task_list(trace: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """(job_name, task_name, task_duration, instance_count, straggler_count) per task with valid rows."""
    return task_list_from_histogram(duration_histogram(valid_instances(trace)), factor)


def flag_stragglers(trace: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Every valid row with its task's avg_duration and is_straggler.

    The join key is the task as one value.  On the separate columns the means
    would stay where their aggregation put them, and Spark splits a large
    partition only if both sides come from a shuffle made for the join.
    """
    valid = valid_instances(trace)
    means = valid.groupBy(*TASK_KEY).agg(F.sum("duration").alias("_s"), F.count("*").alias("_n"))
    means = means.select(
        *TASK_KEY, (F.col("_s").cast("double") / F.col("_n").cast("double")).alias("avg_duration")
    )
    task = F.struct(*TASK_KEY).alias("_task")
    flagged = valid.withColumn("_task", task).join(means.select(task, "avg_duration"), "_task")
    return flagged.select(
        *TRACE_COLUMNS,
        "duration",
        "avg_duration",
        (F.col("duration") > F.lit(float(factor)) * F.col("avg_duration")).alias("is_straggler"),
    )


def straggler_instances(trace: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Straggler rows with their task mean and how many times longer they ran."""
    return flag_stragglers(trace, factor).where("is_straggler").select(
        "job_name",
        "task_name",
        "instance_name",
        "machine_id",
        "status",
        "start_time",
        "end_time",
        "duration",
        "avg_duration",
        (F.col("duration") / F.col("avg_duration")).alias("ratio"),
    )


def top_straggler_tasks(report: DataFrame, limit: int = 20) -> DataFrame:
    """The `limit` tasks with the most stragglers, ties by job then task name."""
    order = [F.desc("straggler_count"), F.asc("job_name"), F.asc("task_name")]
    top = report.where(F.col("straggler_count") >= 1).orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "job_name",
        "task_name",
        "straggler_count",
        "instance_count",
        "task_duration",
    )


def task_duration_quantiles(trace: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per task: exact valid count and approximate 50/90/99th percentile durations.

    Quantile summaries merge across partitions (partial aggregation), so a hot
    task is summarised in parallel; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = valid_instances(trace).groupBy(*TASK_KEY).agg(F.count("*").alias("instance_count"), q.alias("_q"))
    return agg.select(
        *TASK_KEY,
        "instance_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
