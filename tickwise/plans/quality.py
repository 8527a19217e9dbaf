"""Data-quality analyses and raw-line parsing over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import quality
from tickwise.plans.tables import instances, trace_lines
from tickwise.sources.trace import parse_trace_lines

_ALL = ", ".join(
    ["instance_name", "task_name", "job_name", "status", "start_time", "end_time",
     "machine_id", "cpu_avg", "cpu_max", "mem_avg", "mem_max"]
)

DISTINCT_INSTANCES_SQL = "SELECT DISTINCT * FROM instances"

DUPLICATE_INSTANCE_ROWS_SQL = f"""
SELECT {_ALL}, COUNT(*) AS copies FROM instances GROUP BY ALL HAVING COUNT(*) >= 2
"""

INSTANCE_RETRIES_SQL = """
SELECT job_name, task_name, instance_name, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))) = 'failed') AS failed_attempts,
       MIN(start_time) AS first_start, MAX(end_time) AS last_end
FROM (SELECT DISTINCT * FROM instances)
GROUP BY job_name, task_name, instance_name HAVING COUNT(*) >= 2
"""

TRACE_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT *,
    CASE WHEN start_time IS NULL OR end_time IS NULL THEN 'missing_time'
         WHEN end_time <= 0 THEN 'end_not_positive'
         WHEN start_time < 0 THEN 'negative_start'
         WHEN start_time > end_time THEN 'reversed' END AS reason
  FROM instances
),
c AS (
  SELECT COUNT(*) AS "rows",
    COUNT(*) FILTER (WHERE reason = 'missing_time') AS missing_time,
    COUNT(*) FILTER (WHERE reason = 'end_not_positive') AS end_not_positive,
    COUNT(*) FILTER (WHERE reason = 'negative_start') AS negative_start,
    COUNT(*) FILTER (WHERE reason = 'reversed') AS "reversed",
    COUNT(*) FILTER (WHERE reason IS NULL AND start_time = end_time) AS zero_length,
    COUNT(*) FILTER (WHERE cpu_avg IS NULL OR NOT isfinite(cpu_avg)) AS no_cpu_avg,
    COUNT(*) FILTER (WHERE cpu_max IS NULL OR NOT isfinite(cpu_max)) AS no_cpu_max,
    COUNT(*) FILTER (WHERE mem_avg IS NULL OR NOT isfinite(mem_avg)) AS no_mem_avg,
    COUNT(*) FILTER (WHERE mem_max IS NULL OR NOT isfinite(mem_max)) AS no_mem_max,
    COUNT(*) FILTER (WHERE machine_id IS NULL OR machine_id = '') AS no_machine,
    COUNT(*) FILTER (WHERE task_name = '') AS no_task,
    COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM instances)) AS repeated
  FROM r
)
UNPIVOT c ON COLUMNS(*) INTO NAME check_name VALUE row_count
"""

_TIME_RE = "^-?[0-9]+$"
_METRIC_RE = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _field_sql(i: int) -> str:
    return f"CASE WHEN len(f) > {i} THEN f[{i + 1}] END"


def _bad_time_sql(i: int) -> str:
    x = _field_sql(i)
    return f"(({x}) <> '' AND NOT (regexp_full_match({x}, '{_TIME_RE}') AND TRY_CAST({x} AS BIGINT) IS NOT NULL))"


def _bad_metric_sql(i: int) -> str:
    x = _field_sql(i)
    return (
        f"(({x}) <> '' AND NOT (regexp_full_match({x}, '{_METRIC_RE}') "
        f"AND COALESCE(isfinite(TRY_CAST({x} AS DOUBLE)), false)))"
    )


INGEST_QUALITY_REPORT_SQL = f"""
WITH l AS (SELECT file_name, line, regexp_full_match(line, '\\s*') AS blank,
                  string_split(line, ',') AS f FROM trace_lines)
SELECT file_name, COUNT(*) AS lines,
  COUNT(*) FILTER (WHERE blank) AS blank_lines,
  COUNT(*) FILTER (WHERE NOT blank AND len(f) < 11) AS short_lines,
  COUNT(*) FILTER (WHERE NOT blank AND len(f) > 11) AS long_lines,
  COUNT(*) FILTER (WHERE NOT blank AND COALESCE({_bad_time_sql(4)} OR {_bad_time_sql(5)}, false)) AS bad_time,
  COUNT(*) FILTER (WHERE NOT blank AND COALESCE({' OR '.join(_bad_metric_sql(i) for i in (7, 8, 9, 10))}, false)) AS bad_metric
FROM l GROUP BY file_name
"""


def _parsed_field(i: int) -> str:
    return f"CASE WHEN len(f) > {i} THEN f[{i + 1}] END"


def _id_sql(i: int) -> str:
    return f"COALESCE({_parsed_field(i)}, '')"


def _time_sql(i: int) -> str:
    x = _parsed_field(i)
    return f"CASE WHEN regexp_full_match({x}, '{_TIME_RE}') THEN TRY_CAST({x} AS BIGINT) END"


def _metric_sql(i: int) -> str:
    x = _parsed_field(i)
    return (
        f"CASE WHEN regexp_full_match({x}, '{_METRIC_RE}') AND isfinite(TRY_CAST({x} AS DOUBLE)) "
        f"THEN TRY_CAST({x} AS DOUBLE) END"
    )


READ_TRACE_SQL = f"""
SELECT file_name, line_no,
  {_id_sql(0)} AS instance_name, {_id_sql(1)} AS task_name, {_id_sql(2)} AS job_name,
  CASE WHEN {_parsed_field(3)} <> '' THEN {_parsed_field(3)} END AS status,
  {_time_sql(4)} AS start_time, {_time_sql(5)} AS end_time, {_id_sql(6)} AS machine_id,
  {_metric_sql(7)} AS cpu_avg, {_metric_sql(8)} AS cpu_max, {_metric_sql(9)} AS mem_avg, {_metric_sql(10)} AS mem_max
FROM (SELECT *, string_split(line, ',') AS f FROM trace_lines WHERE NOT regexp_full_match(line, '\\s*'))
"""


def distinct_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_instances(instances(spark, data_dir))


def duplicate_instance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_instance_rows(instances(spark, data_dir))


def instance_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.instance_retries(instances(spark, data_dir))


def trace_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trace_quality_report(instances(spark, data_dir))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_quality_report(trace_lines(spark, data_dir))


def read_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_trace_lines(trace_lines(spark, data_dir))
