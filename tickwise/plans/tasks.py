"""Task and job analyses over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import jobs, report_lines, tasks
from tickwise.plans.tables import instances

VALID_INSTANCES_SQL = """
SELECT *, end_time - start_time AS duration
FROM instances
WHERE start_time IS NOT NULL AND end_time IS NOT NULL
  AND end_time > 0 AND start_time >= 0 AND start_time <= end_time
"""

INVALID_INSTANCES_SQL = """
SELECT * FROM (
  SELECT *,
    CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'missing_time'
         WHEN end_time <= 0 THEN 'end_not_positive'
         WHEN start_time < 0 THEN 'negative_start'
         WHEN start_time > end_time THEN 'reversed' END AS reason
  FROM instances
) WHERE reason IS NOT NULL
"""

TASK_MEANS_SQL = f"""
WITH v AS ({VALID_INSTANCES_SQL}),
m AS (
  SELECT job_name, task_name, MIN(start_time) AS first_start, MAX(end_time) AS last_end,
         COUNT(*) AS n, CAST(SUM(duration) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS avg_duration
  FROM v GROUP BY job_name, task_name
)
"""

FLAG_STRAGGLERS_SQL = TASK_MEANS_SQL + """
SELECT v.*, m.avg_duration, v.duration > 1.2 * m.avg_duration AS is_straggler
FROM v JOIN m ON v.job_name = m.job_name AND v.task_name = m.task_name
"""

TASK_STATS_SQL = TASK_MEANS_SQL + """
SELECT job_name, task_name, first_start, last_end, last_end - first_start AS task_duration,
       n AS instance_count, avg_duration
FROM m
"""

TASK_LIST_REPORT_SQL = TASK_MEANS_SQL + """
SELECT m.job_name, m.task_name, ANY_VALUE(m.last_end - m.first_start) AS task_duration,
       ANY_VALUE(m.n) AS instance_count,
       COUNT(*) FILTER (WHERE v.duration > 1.2 * m.avg_duration) AS straggler_count
FROM v JOIN m ON v.job_name = m.job_name AND v.task_name = m.task_name
GROUP BY m.job_name, m.task_name
"""

STRAGGLER_INSTANCES_SQL = f"""
SELECT job_name, task_name, instance_name, machine_id, status, start_time, end_time,
       duration, avg_duration, duration / avg_duration AS ratio
FROM ({FLAG_STRAGGLERS_SQL}) WHERE is_straggler
"""

TOP_STRAGGLER_TASKS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY straggler_count DESC, job_name, task_name) AS INTEGER) AS rank,
       job_name, task_name, straggler_count, instance_count, task_duration
FROM ({TASK_LIST_REPORT_SQL}) WHERE straggler_count >= 1
ORDER BY straggler_count DESC, job_name, task_name LIMIT 20
"""

TASK_REPORT_LINES_SQL = f"""
SELECT task_name || ' -> ' || job_name || ' : ' || chr(9) || CAST(task_duration AS VARCHAR) || ' ; '
       || CAST(instance_count AS VARCHAR) || ' ; ' || CAST(straggler_count AS VARCHAR) AS line
FROM ({TASK_LIST_REPORT_SQL})
"""

INSTANCES_PER_TASK_SQL = """
SELECT job_name, task_name, COUNT(*) AS instance_count FROM instances GROUP BY job_name, task_name
"""

JOB_LIST_REPORT_SQL = """
SELECT job_name, COUNT(DISTINCT task_name) AS task_count, COUNT(*) AS instance_count
FROM instances GROUP BY job_name
"""

JOB_REPORT_LINES_SQL = f"""
SELECT job_name || chr(9) || CAST(task_count AS VARCHAR) || ' ; ' || CAST(instance_count AS VARCHAR) AS line
FROM ({JOB_LIST_REPORT_SQL})
"""

JOB_SUMMARY_SQL = f"""
WITH j AS ({JOB_LIST_REPORT_SQL}),
v AS (
  SELECT job_name, COUNT(*) AS valid_count, MIN(start_time) AS first_start, MAX(end_time) AS last_end
  FROM ({VALID_INSTANCES_SQL}) GROUP BY job_name
),
s AS (SELECT job_name, CAST(SUM(straggler_count) AS BIGINT) AS straggler_count
      FROM ({TASK_LIST_REPORT_SQL}) GROUP BY job_name)
SELECT j.job_name, j.task_count, j.instance_count, COALESCE(v.valid_count, 0) AS valid_count,
       v.first_start, v.last_end, v.last_end - v.first_start AS job_span,
       COALESCE(s.straggler_count, 0) AS straggler_count
FROM j LEFT JOIN v ON j.job_name = v.job_name LEFT JOIN s ON j.job_name = s.job_name
"""

MACHINES_PER_JOB_SQL = """
SELECT job_name,
       COUNT(DISTINCT machine_id) FILTER (WHERE machine_id IS NOT NULL AND machine_id <> '') AS machine_count,
       COUNT(*) AS instance_count
FROM instances GROUP BY job_name
"""


def valid_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.valid_instances(instances(spark, data_dir))


def invalid_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.invalid_instances(instances(spark, data_dir))


def flag_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.flag_stragglers(instances(spark, data_dir))


def task_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.task_stats(instances(spark, data_dir))


def task_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.task_list(instances(spark, data_dir))


def task_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_lines.task_lines(task_list_report(spark, data_dir))


def straggler_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.straggler_instances(instances(spark, data_dir))


def top_straggler_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.top_straggler_tasks(task_list_report(spark, data_dir))


def task_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return tasks.task_duration_quantiles(instances(spark, data_dir))


def instances_per_task(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.instances_per_task(instances(spark, data_dir))


def job_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_list(instances(spark, data_dir))


def job_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_lines.job_lines(job_list_report(spark, data_dir))


def job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_summary(instances(spark, data_dir))


def machines_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.machines_per_job(instances(spark, data_dir))


def machines_per_job_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.machines_per_job_approx(instances(spark, data_dir))


def job_list_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.job_list_approx(instances(spark, data_dir))


def heavy_tasks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.heavy_tasks(instances(spark, data_dir))
