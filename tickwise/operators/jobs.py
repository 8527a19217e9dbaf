"""Job-level reports: tasks and instances per job, machine spread and CPU accounting.

Distinct counts are two aggregations (first by (job, task) or (job, machine),
then by job), both with partial aggregation, so a job holding a large share of
the rows is counted in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.exact import exact
from tickwise.operators.load import cpu_intervals
from tickwise.operators.tasks import DEFAULT_FACTOR, is_valid, task_list_from_histogram
from tickwise.schema import TASK_KEY
from tickwise.sources.storage import materialize


def instances_per_task(trace: DataFrame) -> DataFrame:
    """(job_name, task_name, instance_count) over all rows, no validity filter."""
    return trace.groupBy(*TASK_KEY).agg(F.count("*").alias("instance_count"))


def job_list_from_task_counts(per_task: DataFrame) -> DataFrame:
    return per_task.groupBy("job_name").agg(
        F.count("*").alias("task_count"), F.sum("instance_count").alias("instance_count")
    )


def job_list(trace: DataFrame) -> DataFrame:
    """(job_name, task_count, instance_count): distinct tasks and all rows per job."""
    return job_list_from_task_counts(instances_per_task(trace))


def job_summary(trace: DataFrame, factor: float = DEFAULT_FACTOR) -> DataFrame:
    """Per job: tasks, all and valid instances, valid time span and stragglers.

    One partial aggregation by (job, task, duration of a valid row, else NULL)
    feeds all three parts: the job report (all rows), the valid counts and span,
    and the task report's stragglers (the valid groups form the per-task
    duration histogram).  The grouped rows, far fewer than the trace rows, are
    stored once in the shared folder, so the trace is scanned and shuffled once
    although three aggregations read the result.
    """
    valid = is_valid()
    groups = trace.groupBy(
        "job_name", "task_name", F.when(valid, F.col("end_time") - F.col("start_time")).alias("duration")
    ).agg(
        F.count("*").alias("n"),
        F.min(F.when(valid, F.col("start_time"))).alias("first_start"),
        F.max(F.when(valid, F.col("end_time"))).alias("last_end"),
    )
    groups = materialize(groups)
    per_task = groups.groupBy(*TASK_KEY).agg(F.sum("n").alias("instance_count"))
    jobs = job_list_from_task_counts(per_task)
    hist = groups.where(F.col("duration").isNotNull())
    valid_per_job = hist.groupBy("job_name").agg(
        F.sum("n").alias("valid_count"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    )
    stragglers = task_list_from_histogram(hist, factor).groupBy("job_name").agg(
        F.sum("straggler_count").alias("straggler_count")
    )
    joined = jobs.join(valid_per_job, "job_name", "left").join(stragglers, "job_name", "left")
    return joined.select(
        "job_name",
        "task_count",
        "instance_count",
        F.coalesce(F.col("valid_count"), F.lit(0)).cast("bigint").alias("valid_count"),
        "first_start",
        "last_end",
        (F.col("last_end") - F.col("first_start")).alias("job_span"),
        F.coalesce(F.col("straggler_count"), F.lit(0)).cast("bigint").alias("straggler_count"),
    )


def _named_machine():
    m = F.col("machine_id")
    return m.isNotNull() & (m != "")


def machines_per_job(trace: DataFrame) -> DataFrame:
    """(job_name, machine_count, instance_count); NULL and '' machines are not counted."""
    per_machine = trace.groupBy("job_name", "machine_id").agg(F.count("*").alias("n"))
    return per_machine.groupBy("job_name").agg(
        F.count_if(_named_machine()).alias("machine_count"), F.sum("n").alias("instance_count")
    )


#: Base-2 logarithm of a full sketch's size in buckets: a relative standard error below 1%.
SKETCH_SIZE = 14


def _distinct_estimate(value: Column) -> Column:
    """Approximate distinct non-null values; a group with few of them keeps only those, not a full sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_SIZE))


def machines_per_job_approx(trace: DataFrame) -> DataFrame:
    """(job_name, instance_count, machine_count_est) with HyperLogLog distinct counts."""
    named = F.when(_named_machine(), F.col("machine_id"))
    return trace.groupBy("job_name").agg(
        F.count("*").alias("instance_count"),
        _distinct_estimate(named).alias("machine_count_est"),
    )


def job_list_approx(trace: DataFrame) -> DataFrame:
    """(job_name, instance_count, task_count_est): one aggregation, HyperLogLog task counts."""
    return trace.groupBy("job_name").agg(
        F.count("*").alias("instance_count"),
        _distinct_estimate(F.col("task_name")).alias("task_count_est"),
    )


def heavy_tasks(trace: DataFrame, share: float = 0.01) -> DataFrame:
    """(job_name, task_name, rows_est): tasks holding at least `share` of all rows.

    Counts come from a partial aggregate per (job, task); the total row count is
    a scalar subquery, so the whole runs as one plan.
    """
    counts = instances_per_task(trace)
    total = trace.agg(F.count("*")).scalar()
    return counts.where(F.col("instance_count") >= F.lit(share) * total).select(
        *TASK_KEY, F.col("instance_count").alias("rows_est")
    )


def job_cpu_seconds(trace: DataFrame) -> DataFrame:
    """(job_name, core_seconds, interval_count): exact sum of cpu * run length / 100 per job."""
    iv = cpu_intervals(trace, "avg")
    usage = exact(F.col("cpu")) * (F.col("end_time") - F.col("start_time"))
    agg = iv.groupBy("job_name").agg(F.sum(usage).alias("_total"), F.count("*").alias("interval_count"))
    return agg.select(
        "job_name", (F.col("_total").cast("double") / F.lit(100.0)).alias("core_seconds"), "interval_count"
    )


def top_jobs_by_cpu(per_job: DataFrame, limit: int = 10) -> DataFrame:
    """(rank, job_name, core_seconds, share): the heaviest CPU consumers."""
    order = [F.desc("core_seconds"), F.asc("job_name")]
    total = per_job.agg(F.sum("core_seconds")).scalar()
    top = per_job.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "job_name",
        "core_seconds",
        F.when(total != 0, F.col("core_seconds") / total).alias("share"),
    )
