"""Analyses over a data folder that explain skew, waves, failures and slow hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import chains, diagnosis
from tickwise.plans.load import CLUSTER_LOAD_AVG_SQL, EXPAND_TICKS_AVG_SQL, MACHINE_LOAD_SQL
from tickwise.plans.tables import instances
from tickwise.plans.tasks import FLAG_STRAGGLERS_SQL, JOB_LIST_REPORT_SQL, TASK_STATS_SQL, VALID_INSTANCES_SQL

JOB_LOAD_SHARE_SQL = f"""
WITH hot AS (SELECT job_name FROM ({JOB_LIST_REPORT_SQL}) ORDER BY instance_count DESC, job_name LIMIT 1),
own AS (
  SELECT tick, CAST(SUM(CAST(cpu AS DECIMAL(24,6))) AS DOUBLE) AS job_load
  FROM ({EXPAND_TICKS_AVG_SQL.replace("machine_id, unnest", "job_name, unnest")}) WHERE job_name = (SELECT job_name FROM hot)
  GROUP BY tick
)
SELECT tick, (SELECT job_name FROM hot) AS job_name, cpu_load, COALESCE(job_load, 0) AS job_load,
       CASE WHEN cpu_load <> 0 THEN COALESCE(job_load, 0) / cpu_load END AS load_share
FROM ({CLUSTER_LOAD_AVG_SQL}) LEFT JOIN own USING (tick)
"""

TASK_WAVE_STARTS_SQL = f"""
WITH v AS (
  SELECT job_name, task_name, start_time, COUNT(*) OVER (PARTITION BY job_name, task_name) AS total,
         start_time - LAG(start_time) OVER (PARTITION BY job_name, task_name ORDER BY start_time) AS gap
  FROM ({VALID_INSTANCES_SQL})
),
w AS (
  SELECT *, CAST(SUM(CASE WHEN gap <= 60 THEN 0 ELSE 1 END)
            OVER (PARTITION BY job_name, task_name ORDER BY start_time RANGE UNBOUNDED PRECEDING) AS BIGINT) AS wave
  FROM v WHERE total >= 100
)
SELECT job_name, task_name, wave, MIN(start_time) AS wave_start, MAX(start_time) AS last_start, COUNT(*) AS instance_count
FROM w GROUP BY job_name, task_name, wave
"""

FAILED_WORK_REPORT_SQL = """
WITH a AS (
  SELECT *, lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))) AS s,
         CASE WHEN start_time < end_time AND isfinite(cpu_avg)
              THEN CAST(cpu_avg AS DECIMAL(24,6)) * (end_time - start_time) ELSE 0 END AS usage
  FROM (SELECT DISTINCT * FROM instances)
),
f AS (
  SELECT *, s IN ('failed', 'interrupted') AS failed,
         EXISTS (SELECT 1 FROM a b WHERE b.job_name = a.job_name AND b.task_name = a.task_name
                 AND b.instance_name = a.instance_name AND b.s = 'terminated' AND b.start_time >= a.end_time) AS later
  FROM a
)
SELECT job_name, COUNT(*) FILTER (WHERE failed) AS failed_count, COUNT(*) FILTER (WHERE failed AND later) AS recovered_count,
       CAST(SUM(usage) FILTER (WHERE failed) AS DOUBLE) / 100 AS failed_core_seconds, CAST(SUM(usage) AS DOUBLE) / 100 AS core_seconds
FROM f GROUP BY job_name HAVING COUNT(*) FILTER (WHERE failed) > 0
"""

STRAGGLER_MACHINE_REPORT_SQL = f"""
WITH r AS (
  SELECT COALESCE(machine_id, '') AS machine_id, start_time, end_time, duration, avg_duration, is_straggler
  FROM ({FLAG_STRAGGLERS_SQL})
),
t AS (SELECT machine_id, is_straggler, unnest(range(start_time, end_time)) AS tick FROM r WHERE start_time < end_time),
l AS (
  SELECT t.machine_id, AVG(COALESCE(cpu_load, 0)) FILTER (WHERE is_straggler) AS straggler_load,
         AVG(COALESCE(cpu_load, 0)) FILTER (WHERE NOT is_straggler) AS other_load
  FROM t LEFT JOIN ({MACHINE_LOAD_SQL}) m ON m.machine_id = t.machine_id AND m.tick = t.tick GROUP BY t.machine_id
)
SELECT r.machine_id, COUNT(*) AS instance_count, COUNT(*) FILTER (WHERE is_straggler) AS straggler_count,
       AVG(duration / avg_duration) FILTER (WHERE avg_duration > 0) AS mean_ratio,
       ANY_VALUE(straggler_load) AS straggler_load, ANY_VALUE(other_load) AS other_load
FROM r LEFT JOIN l ON l.machine_id = r.machine_id GROUP BY r.machine_id
"""

DEPENDENCY_WAIT_REPORT_SQL = f"""
WITH t AS (
  SELECT job_name, task_name, first_start, last_end, string_split(substr(task_name, 2), '_') AS n
  FROM ({TASK_STATS_SQL}) WHERE regexp_full_match(task_name, '[A-Z][0-9]+(_[0-9]+)*')
),
d AS (SELECT DISTINCT job_name, task_name, first_start, CAST(n[1] AS HUGEINT) AS own, CAST(unnest(n[2:]) AS HUGEINT) AS before FROM t)
SELECT d.job_name, d.task_name, COUNT(*) AS dependency_count, FIRST(b.task_name ORDER BY b.last_end DESC, b.task_name) AS waited_for,
       MAX(b.last_end) AS ready_time, d.first_start, d.first_start - MAX(b.last_end) AS wait_ticks
FROM d JOIN t b ON b.job_name = d.job_name AND CAST(b.n[1] AS HUGEINT) = before
WHERE before < own GROUP BY d.job_name, d.task_name, d.first_start
"""


def job_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.job_load_share(instances(spark, data_dir))


def task_wave_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.task_wave_starts(instances(spark, data_dir))


def job_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return chains.critical_path(instances(spark, data_dir))


def dependency_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return chains.dependency_waits(instances(spark, data_dir))


def failed_work_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.failed_work(instances(spark, data_dir))


def straggler_machine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis.straggler_machines(instances(spark, data_dir))
