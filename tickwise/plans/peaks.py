"""Peak reports over a data folder: cluster-wide, per machine and per monitored series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.exact import exact
from tickwise.functions.parse import is_finite
from tickwise.operators import load, peaks, report_lines
from tickwise.operators.scan import BUCKET, DEFAULT_WIDTH, running_totals, small_tasks
from tickwise.plans.load import (
    CLUSTER_LOAD_AVG_SQL,
    CLUSTER_LOAD_MAX_SQL,
    CPU_INTERVALS_AVG_SQL,
    MACHINE_LOAD_SQL,
)
from tickwise.plans.tables import instances, load_series
from tickwise.sources.storage import materialize


def _peaks_sql(series_sql: str, keys: str = "") -> str:
    """The all-time-high rule over a (keys, tick, v) series, as ordered window scans."""
    part = f"PARTITION BY {keys}" if keys else ""
    group = f"{keys}, run" if keys else "run"
    select_keys = f"{keys}, " if keys else ""
    return f"""
WITH s AS ({series_sql}),
b AS (SELECT *, GREATEST(COALESCE(MAX(v) OVER ({part} ORDER BY tick
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS b FROM s),
c AS (SELECT *, v > b AS rise, v < b AS drp FROM b),
r AS (SELECT *, COALESCE(SUM(CASE WHEN rise THEN 0 ELSE 1 END) OVER ({part} ORDER BY tick
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM c),
g AS (SELECT {select_keys}MIN(tick) FILTER (WHERE rise) AS first_rise,
             SUM(v) FILTER (WHERE rise) AS usage, MAX(tick) FILTER (WHERE drp) AS drop_tick
      FROM r GROUP BY {group})
SELECT {select_keys}first_rise - 1 AS peak_start, CAST(usage AS DOUBLE) AS usage,
       drop_tick - (first_rise - 1) AS duration
FROM g WHERE first_rise IS NOT NULL AND drop_tick IS NOT NULL
"""


def _ranked_sql(peaks_sql: str, keys: str = "") -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    select_keys = f"{keys}, " if keys else ""
    return f"""
SELECT {select_keys}ROW_NUMBER() OVER ({part} ORDER BY usage DESC, peak_start, duration DESC) AS peak_rank,
       peak_start, usage, duration
FROM ({peaks_sql})
"""


PEAK_REPORT_AVG_SQL = _ranked_sql(
    _peaks_sql(f"SELECT tick, CAST(cpu_load AS DECIMAL(38,6)) AS v FROM ({CLUSTER_LOAD_AVG_SQL})")
)
PEAK_REPORT_MAX_SQL = _ranked_sql(
    _peaks_sql(f"SELECT tick, CAST(cpu_load AS DECIMAL(38,6)) AS v FROM ({CLUSTER_LOAD_MAX_SQL})")
)
PEAK_REPORT_LINES_SQL = f"""
SELECT peak_rank, CAST(peak_start AS VARCHAR) || chr(9) || CAST(usage AS VARCHAR) || ';' || CAST(duration AS VARCHAR) AS line
FROM ({PEAK_REPORT_AVG_SQL})
"""
PEAK_DRIVERS_SQL = f"""
WITH s AS (SELECT tick, CAST(cpu_load AS DECIMAL(38,6)) AS v FROM ({CLUSTER_LOAD_AVG_SQL})),
b AS (SELECT *, GREATEST(COALESCE(MAX(v) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS b FROM s),
c AS (SELECT *, v > b AS rise, v < b AS drp FROM b),
r AS (SELECT *, COALESCE(SUM(CASE WHEN rise THEN 0 ELSE 1 END) OVER (ORDER BY tick
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM c),
g AS (SELECT MIN(tick) FILTER (WHERE rise) AS first_rise, SUM(v) FILTER (WHERE rise) AS usage,
             MAX(tick) FILTER (WHERE drp) AS drop_tick, MAX(tick) FILTER (WHERE rise) AS peak_tick,
             MAX(v) FILTER (WHERE rise) AS peak_load FROM r GROUP BY run),
p AS (SELECT ROW_NUMBER() OVER (ORDER BY CAST(usage AS DOUBLE) DESC, first_rise - 1, drop_tick - (first_rise - 1) DESC) AS peak_rank,
             first_rise - 1 AS peak_start, peak_tick, peak_load
      FROM g WHERE first_rise IS NOT NULL AND drop_tick IS NOT NULL),
j AS (SELECT p.peak_rank, p.peak_start, p.peak_tick, p.peak_load, i.job_name,
             SUM(CAST(i.cpu AS DECIMAL(24,6))) AS job_load
      FROM p JOIN ({CPU_INTERVALS_AVG_SQL}) i ON i.start_time <= p.peak_tick AND p.peak_tick < i.end_time
      GROUP BY ALL),
t AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY peak_rank ORDER BY job_load DESC, job_name) AS n FROM j)
SELECT peak_rank, peak_start, peak_tick, CAST(peak_load AS DOUBLE) AS cpu_load, job_name,
       CAST(job_load AS DOUBLE) AS job_load,
       CASE WHEN peak_load <> 0 THEN CAST(job_load AS DOUBLE) / CAST(peak_load AS DOUBLE) END AS share
FROM t WHERE n = 1
"""

MACHINE_LOAD_PEAKS_SQL = _ranked_sql(
    _peaks_sql(
        f"SELECT machine_id, tick, CAST(cpu_load AS DECIMAL(38,6)) AS v FROM ({MACHINE_LOAD_SQL})", "machine_id"
    ),
    "machine_id",
)
_SERIES_SQL = """
SELECT DISTINCT series_id, tick, cpu_load AS v FROM load_series
WHERE cpu_load IS NOT NULL AND isfinite(cpu_load)
"""
SERIES_PEAKS_SQL = _peaks_sql(_SERIES_SQL, "series_id")
SERIES_PEAKS_RANKED_SQL = _ranked_sql(SERIES_PEAKS_SQL, "series_id")


def ranked_cluster_peaks(trace: DataFrame, metric: str = "avg", width: int = DEFAULT_WIDTH) -> DataFrame:
    """(peak_rank, peak_start, usage, duration) of the cluster-wide load on one metric.

    The probe ticks (two per constant-load segment, see segment_probe_ticks) are
    written to the shared folder before the two ordered scans of the peak rule,
    so those scans start from a small stored series rather than the raw trace.
    """
    segments = load.load_segments(load.cpu_intervals(trace, metric), width=width)
    probes = materialize(peaks.segment_probe_ticks(segments))
    found = peaks.detect_peaks(probes, width=width)
    return peaks.rank_peaks(peaks.with_double_usage(found))


def peak_drivers_of(trace: DataFrame, metric: str = "avg", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Which job drove each cluster peak.

    One row per ranked peak: peak_rank, peak_start, peak_tick (its highest tick),
    cpu_load (the cluster load there), job_name (the job with the most CPU
    running at that tick, ties to the smaller name), job_load and share =
    job_load / cpu_load (NULL when the load is 0).

    The peaks are numbered by time.  A change of a job's load at some tick first
    shows at the next peak after it, so each job's changes are summed by that
    peak's number, and a running sum gives the job's load at every peak: no
    interval is compared with peaks.
    """
    intervals = load.cpu_intervals(trace, metric)
    segments = load.load_segments(intervals, width=width)
    probes = materialize(peaks.segment_probe_ticks(segments))
    found = peaks.detect_peaks(probes, width=width, with_top=True)
    ranked = peaks.rank_peaks(peaks.with_double_usage(found)).select(
        "peak_rank", "peak_start", "peak_tick", "peak_load", F.row_number().over(Window.orderBy("peak_tick")).alias("number")
    )
    ranked = materialize(ranked)
    changes = load.load_changes(intervals, ["job_name"])
    # The number of the first peak at or after each tick at which a job changes.
    marks = changes.select("tick").distinct().select("tick", F.lit(0).alias("is_peak"))
    marks = marks.unionByName(ranked.select(F.col("peak_tick").alias("tick"), F.lit(1).alias("is_peak")))
    marks = marks.groupBy("tick").agg(F.max("is_peak").alias("is_peak"))
    before = running_totals(marks, [], "tick", sums={"passed": "is_peak"}, exclusive=True, width=width)
    numbered = changes.join(before.select("tick", (F.col("passed") + 1).alias("number")), "tick")
    steps = numbered.groupBy("job_name", "number").agg(F.sum("d_load").alias("d_load"), F.sum("d_active").alias("d_active"))
    job = Window.partitionBy("job_name").orderBy("number")
    levels = steps.select(
        "job_name",
        "number",
        F.lead("number").over(job).alias("until"),
        F.sum("d_load").over(job).alias("job_load"),
        F.sum("d_active").over(job).alias("active"),
    )
    # A job that still runs has a later change, so `until` is set wherever it is active.
    running = levels.where(F.col("active") > 0).select(
        "job_name", "job_load", F.explode(F.sequence("number", F.col("until") - 1)).alias("number")
    )
    per_job = running.join(ranked, "number")
    order = Window.partitionBy("peak_rank").orderBy(F.desc("job_load"), F.asc("job_name"))
    top = per_job.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1)
    load_at = F.col("peak_load").cast("double")
    return top.select(
        "peak_rank",
        "peak_start",
        "peak_tick",
        load_at.alias("cpu_load"),
        "job_name",
        F.col("job_load").cast("double").alias("job_load"),
        F.when(F.col("peak_load") != 0, F.col("job_load").cast("double") / load_at).alias("share"),
    )


def ranked_machine_peaks(trace: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """(machine_id, peak_rank, peak_start, usage, duration) of each machine's max-CPU load.

    Only the segments that decide its peaks are put together and scanned in one
    window partition for each machine.
    """
    keys = ["machine_id"]
    segments = load.cut_segments(load.cpu_intervals(trace, "max"), keys, width)
    segments = peaks.peak_segments(segments, [*keys, BUCKET]).repartition(small_tasks(trace), *keys)
    found = peaks.detect_peaks(peaks.segment_probe_ticks(segments, keys), keys, width=None)
    return peaks.rank_peaks(peaks.with_double_usage(found), keys)


def monitored_series_peaks(series: DataFrame, width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """(series_id, peak_start, usage, duration) per monitored series; repeated rows count once.

    A monitored series is a raw tick series, one row per sample, so it is scanned
    in tick buckets: one series may be long.
    """
    clean = (
        series.where(is_finite(F.col("cpu_load")))
        .select("series_id", "tick", "cpu_load", exact(F.col("cpu_load")).alias("amount"))
        .dropDuplicates(["series_id", "tick"])
    )
    found = peaks.detect_peaks(clean, ["series_id"], value="cpu_load", width=width, amount="amount")
    return peaks.with_double_usage(found)


def peak_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_drivers_of(instances(spark, data_dir), "avg")


def peak_report_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_cluster_peaks(instances(spark, data_dir), "avg")


def peak_report_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_cluster_peaks(instances(spark, data_dir), "max")


def peak_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_lines.peak_lines(peak_report_avg(spark, data_dir))


def machine_load_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_machine_peaks(instances(spark, data_dir))


def series_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitored_series_peaks(load_series(spark, data_dir))


def series_peaks_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return peaks.rank_peaks(series_peaks(spark, data_dir), ["series_id"])
