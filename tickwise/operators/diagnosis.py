"""Why the cluster behaved as it did: skewed jobs, waves of starts, failed work and slow hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.exact import exact
from tickwise.functions.parse import is_finite, is_status
from tickwise.operators.jobs import job_list
from tickwise.operators.load import change_rows, cluster_load, cpu_intervals, sum_changes
from tickwise.operators.tasks import flag_stragglers, valid_instances
from tickwise.schema import TASK_KEY, TRACE_COLUMNS


def job_load_share(trace: DataFrame) -> DataFrame:
    """(tick, job_name, cpu_load, job_load, load_share): the hot job's part of each busy tick's load.

    The hot job has the most instance rows, the lowest name on ties.  The share
    is NULL where the cluster's load is 0.
    """
    hot = job_list(trace).orderBy(F.desc("instance_count"), "job_name").select("job_name").first()
    name = hot.job_name if hot else None
    own = cluster_load(trace.where(F.col("job_name") == F.lit(name))).withColumnRenamed("cpu_load", "job_load")
    job = F.coalesce("job_load", F.lit(0.0))
    return cluster_load(trace).join(own, "tick", "left").select(
        "tick",
        F.lit(name).cast("string").alias("job_name"),
        "cpu_load",
        job.alias("job_load"),
        F.when(F.col("cpu_load") != 0, job / F.col("cpu_load")).alias("load_share"),
    )


def task_wave_starts(trace: DataFrame, least_rows: int = 100, gap: int = 60) -> DataFrame:
    """(job_name, task_name, wave, wave_start, last_start, instance_count) of every task with `least_rows` valid rows.

    A start more than `gap` ticks after the task's start before it opens a new
    wave.  The rows are counted per start tick first, so a task holding much of
    the trace reaches the ordered scan as one row per tick.
    """
    starts = valid_instances(trace).groupBy(*TASK_KEY, "start_time").agg(F.count("*").alias("n"))
    task = Window.partitionBy(*TASK_KEY)
    in_order = task.orderBy("start_time")
    opens = F.coalesce(F.col("start_time") - F.lag("start_time").over(in_order) > gap, F.lit(True))
    large = starts.select("*", F.sum("n").over(task).alias("rows"), opens.cast("bigint").alias("opens")).where(
        F.col("rows") >= least_rows
    )
    return (
        large.withColumn("wave", F.sum("opens").over(in_order))
        .groupBy(*TASK_KEY, "wave")
        .agg(
            F.min("start_time").alias("wave_start"), F.max("start_time").alias("last_start"), F.sum("n").alias("instance_count")
        )
    )


def failed_work(trace: DataFrame) -> DataFrame:
    """(job_name, failed_count, recovered_count, failed_core_seconds, core_seconds) of jobs with a failed attempt.

    Rows logged twice are one attempt.  A failed or interrupted attempt is
    recovered if an attempt of the same instance that started at or after its
    end terminated normally.
    """
    attempts = trace.select(*TRACE_COLUMNS).distinct()
    failed = is_status(F.col("status"), "failed") | is_status(F.col("status"), "interrupted")
    ran = (F.col("start_time") < F.col("end_time")) & is_finite(F.col("cpu_avg"))
    usage = F.when(ran, exact(F.col("cpu_avg")) * (F.col("end_time") - F.col("start_time"))).otherwise(F.lit(0))
    instance = Window.partitionBy(*TASK_KEY, "instance_name")
    last_success = F.max(F.when(is_status(F.col("status"), "terminated"), F.col("start_time"))).over(instance)
    judged = attempts.select("job_name", failed.alias("failed"), usage.alias("usage"), (last_success >= F.col("end_time")).alias("later"))
    jobs = judged.groupBy("job_name").agg(
        F.count_if("failed").alias("failed_count"),
        F.count_if(F.col("failed") & F.col("later")).alias("recovered_count"),
        F.sum(F.when(F.col("failed"), F.col("usage"))).alias("failed_usage"),
        F.sum("usage").alias("usage"),
    )
    return jobs.where("failed_count > 0").select(
        "job_name",
        "failed_count",
        "recovered_count",
        (F.col("failed_usage").cast("double") / 100).alias("failed_core_seconds"),
        (F.col("usage").cast("double") / 100).alias("core_seconds"),
    )


def straggler_machines(trace: DataFrame) -> DataFrame:
    """(machine_id, instance_count, straggler_count, mean_ratio, straggler_load, other_load) of every machine with valid rows.

    The loads are means of the machine's load over all ticks that stragglers, or
    the other instances, were running; long runs weigh more.  They come from the
    running integral of the load: an instance adds its value at the end and
    takes off that at the start, so no instance is expanded to ticks.
    """
    rows = flag_stragglers(trace).withColumn("machine_id", F.coalesce("machine_id", F.lit("")))
    late, ratio = F.col("is_straggler"), F.when(F.col("avg_duration") > 0, F.col("duration") / F.col("avg_duration"))
    machines = rows.groupBy("machine_id").agg(
        F.count("*").alias("instance_count"),
        F.count_if(late).alias("straggler_count"),
        F.avg(ratio).alias("mean_ratio"),
        F.sum(F.when(late, F.col("duration")).otherwise(0)).alias("late_ticks"),
        F.sum(F.when(late, 0).otherwise(F.col("duration"))).alias("other_ticks"),
    )
    sign = F.when(late, 1).otherwise(0)
    ends = [
        F.struct(F.col(tick).alias("tick"), (way * sign).alias("late"), (way * (1 - sign)).alias("other"))
        for tick, way in (("start_time", F.lit(-1)), ("end_time", F.lit(1)))
    ]
    marks = rows.select("machine_id", F.inline(F.array(*ends))).groupBy("machine_id", "tick").agg(
        F.sum("late").alias("late"), F.sum("other").alias("other")
    )
    changes = sum_changes(change_rows(cpu_intervals(trace, "max"), ["machine_id"]), ["machine_id"])
    points = marks.join(changes, ["machine_id", "tick"], "full")
    in_order = Window.partitionBy("machine_id").orderBy("tick")
    change = F.coalesce("d_load", F.lit(0))
    loads = points.withColumn("load_before", F.sum(change).over(in_order) - change)
    area = F.col("load_before") * F.coalesce(F.col("tick") - F.lag("tick").over(in_order), F.lit(0))
    integral = loads.withColumn("area", area).withColumn("area", F.sum("area").over(in_order))
    totals = integral.groupBy("machine_id").agg(
        F.sum(F.col("area") * F.coalesce("late", F.lit(0))).cast("double").alias("late_area"),
        F.sum(F.col("area") * F.coalesce("other", F.lit(0))).cast("double").alias("other_area"),
    )
    return machines.join(totals, "machine_id").select(
        "machine_id",
        "instance_count",
        "straggler_count",
        "mean_ratio",
        F.when(F.col("late_ticks") > 0, F.col("late_area") / F.col("late_ticks")).alias("straggler_load"),
        F.when(F.col("other_ticks") > 0, F.col("other_area") / F.col("other_ticks")).alias("other_load"),
    )
