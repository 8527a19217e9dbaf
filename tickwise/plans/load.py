"""Load series, capacity and CPU accounting over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import capacity, jobs, load, report_lines
from tickwise.plans.tables import instances


def _intervals_sql(metric_column: str) -> str:
    return f"""
SELECT job_name, task_name, instance_name, COALESCE(machine_id, '') AS machine_id,
       start_time, end_time, {metric_column} AS cpu
FROM instances
WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND start_time < end_time
  AND {metric_column} IS NOT NULL AND isfinite({metric_column})
"""


CPU_INTERVALS_AVG_SQL = _intervals_sql("cpu_avg")
CPU_INTERVALS_MAX_SQL = _intervals_sql("cpu_max")

EXPAND_TICKS_AVG_SQL = f"SELECT machine_id, unnest(range(start_time, end_time)) AS tick, cpu FROM ({CPU_INTERVALS_AVG_SQL})"
EXPAND_TICKS_MAX_SQL = f"SELECT machine_id, unnest(range(start_time, end_time)) AS tick, cpu FROM ({CPU_INTERVALS_MAX_SQL})"


def _cluster_load_sql(expand_sql: str) -> str:
    return f"""
SELECT tick, CAST(SUM(CAST(cpu AS DECIMAL(24,6))) AS DOUBLE) AS cpu_load
FROM ({expand_sql}) GROUP BY tick
"""


CLUSTER_LOAD_AVG_SQL = _cluster_load_sql(EXPAND_TICKS_AVG_SQL)
CLUSTER_LOAD_MAX_SQL = _cluster_load_sql(EXPAND_TICKS_MAX_SQL)

MACHINE_LOAD_SQL = f"""
SELECT machine_id, tick, CAST(SUM(CAST(cpu AS DECIMAL(24,6))) AS DOUBLE) AS cpu_load
FROM ({EXPAND_TICKS_MAX_SQL}) GROUP BY machine_id, tick
"""

MACHINE_CAPACITY_REPORT_SQL = f"""
SELECT machine_id, MAX(cpu_load) AS peak_load,
       CAST(CASE WHEN MAX(cpu_load) > 0 THEN CEIL(MAX(cpu_load) / 100.0) ELSE 0 END AS BIGINT) AS cores
FROM ({MACHINE_LOAD_SQL}) GROUP BY machine_id
"""

MACHINE_REPORT_LINES_SQL = f"""
SELECT machine_id || chr(9) || CAST(cores AS VARCHAR) AS line FROM ({MACHINE_CAPACITY_REPORT_SQL})
"""

MACHINE_CORES_HISTOGRAM_SQL = f"""
SELECT cores, COUNT(*) AS machine_count FROM ({MACHINE_CAPACITY_REPORT_SQL}) GROUP BY cores
"""

MACHINE_PEAK_TICK_SQL = f"""
WITH l AS ({MACHINE_LOAD_SQL}),
p AS (SELECT machine_id, MAX(cpu_load) AS peak_load FROM l GROUP BY machine_id)
SELECT p.machine_id, p.peak_load, MIN(l.tick) AS first_peak_tick, COUNT(*) AS peak_ticks
FROM p JOIN l ON l.machine_id = p.machine_id AND l.cpu_load = p.peak_load
GROUP BY p.machine_id, p.peak_load
"""

MACHINE_USAGE_SUMMARY_SQL = f"""
WITH e AS (SELECT machine_id, tick, SUM(CAST(cpu AS DECIMAL(24,6))) AS load
           FROM ({EXPAND_TICKS_MAX_SQL}) GROUP BY machine_id, tick)
SELECT machine_id, COUNT(*) AS busy_ticks,
       CAST(SUM(load) AS DOUBLE) / 100.0 AS core_seconds,
       CAST(SUM(load) AS DOUBLE) / COUNT(*) AS mean_busy_load,
       CAST(MAX(load) AS DOUBLE) AS peak_load,
       CAST(CASE WHEN MAX(load) > 0 THEN CEIL(CAST(MAX(load) AS DOUBLE) / 100.0) ELSE 0 END AS BIGINT) AS cores
FROM e GROUP BY machine_id
"""

CLUSTER_CONCURRENCY_SQL = """
SELECT tick, COUNT(*) AS running FROM (
  SELECT unnest(range(start_time, end_time)) AS tick FROM instances
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND start_time < end_time
) GROUP BY tick
"""

CLUSTER_IDLE_GAPS_SQL = f"""
WITH t AS (SELECT tick FROM ({CLUSTER_CONCURRENCY_SQL})),
n AS (SELECT tick, LEAD(tick) OVER (ORDER BY tick) AS next_tick FROM t)
SELECT tick + 1 AS gap_start, next_tick AS gap_end, next_tick - tick - 1 AS length
FROM n WHERE next_tick > tick + 1
"""

MACHINE_IDLE_GAPS_SQL = """
WITH t AS (
  SELECT DISTINCT COALESCE(machine_id, '') AS machine_id, unnest(range(start_time, end_time)) AS tick
  FROM instances WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND start_time < end_time
),
n AS (SELECT machine_id, tick, LEAD(tick) OVER (PARTITION BY machine_id ORDER BY tick) AS next_tick FROM t)
SELECT machine_id, tick + 1 AS gap_start, next_tick AS gap_end, next_tick - tick - 1 AS length
FROM n WHERE next_tick > tick + 1
"""

CLUSTER_LOAD_HOURLY_SQL = f"""
WITH e AS (SELECT tick, SUM(CAST(cpu AS DECIMAL(24,6))) AS load FROM ({EXPAND_TICKS_AVG_SQL}) GROUP BY tick)
SELECT CAST(floor(tick / 3600) AS BIGINT) AS hour, COUNT(*) AS active_ticks,
       CAST(SUM(load) AS DOUBLE) / COUNT(*) AS mean_load, CAST(MAX(load) AS DOUBLE) AS max_load
FROM e GROUP BY 1
"""

CLUSTER_LOAD_SEGMENTS_SQL = f"""
WITH l AS ({CLUSTER_LOAD_AVG_SQL}),
f AS (SELECT tick, cpu_load,
        CASE WHEN LAG(tick) OVER (ORDER BY tick) = tick - 1
              AND LAG(cpu_load) OVER (ORDER BY tick) = cpu_load THEN 0 ELSE 1 END AS opens
      FROM l),
g AS (SELECT *, SUM(opens) OVER (ORDER BY tick) AS grp FROM f)
SELECT MIN(tick) AS seg_start, MAX(tick) + 1 AS seg_end, ANY_VALUE(cpu_load) AS cpu_load FROM g GROUP BY grp
"""

JOB_CPU_SECONDS_SQL = f"""
SELECT job_name,
       CAST(SUM(CAST(cpu AS DECIMAL(24,6)) * (end_time - start_time)) AS DOUBLE) / 100.0 AS core_seconds,
       COUNT(*) AS interval_count
FROM ({CPU_INTERVALS_AVG_SQL}) GROUP BY job_name
"""

TOP_JOBS_BY_CPU_SQL = f"""
WITH j AS ({JOB_CPU_SECONDS_SQL}), t AS (SELECT SUM(core_seconds) AS total FROM j)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY core_seconds DESC, job_name) AS INTEGER) AS rank, job_name, core_seconds,
       CASE WHEN t.total <> 0 THEN core_seconds / t.total END AS share
FROM j, t ORDER BY core_seconds DESC, job_name LIMIT 10
"""


def cpu_intervals_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.cpu_intervals(instances(spark, data_dir), "avg")


def cpu_intervals_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.cpu_intervals(instances(spark, data_dir), "max")


def expand_ticks_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.expand_ticks(cpu_intervals_avg(spark, data_dir))


def expand_ticks_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.expand_ticks(cpu_intervals_max(spark, data_dir))


def cluster_load_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.cluster_load(instances(spark, data_dir), "avg")


def cluster_load_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.cluster_load(instances(spark, data_dir), "max")


def machine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.machine_load(instances(spark, data_dir))


def cluster_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.cluster_concurrency(instances(spark, data_dir))


def cluster_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.cluster_idle_gaps(instances(spark, data_dir))


def machine_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.machine_idle_gaps(instances(spark, data_dir))


def cluster_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.cluster_load_hourly(instances(spark, data_dir))


def cluster_load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.cluster_load_segments(instances(spark, data_dir))


def cluster_load_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.cluster_load_quantiles(instances(spark, data_dir))


def machine_capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.machine_cores(instances(spark, data_dir))


def machine_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_lines.machine_lines(machine_capacity_report(spark, data_dir))


def machine_cores_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.cores_histogram(machine_capacity_report(spark, data_dir))


def machine_peak_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.machine_peak_tick(instances(spark, data_dir))


def machine_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return capacity.machine_usage_summary(instances(spark, data_dir))


def job_cpu_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_cpu_seconds(instances(spark, data_dir))


def top_jobs_by_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.top_jobs_by_cpu(job_cpu_seconds(spark, data_dir))
