"""The text layouts of the written reports, one line per result row.

Integers print in plain decimal, doubles as the JVM prints them
(tickwise.functions.format.double_text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.format import double_text

TAB = "\t"


def task_lines(report: DataFrame) -> DataFrame:
    """`task -> job : <TAB>duration ; instances ; stragglers`, the task name first."""
    line = F.concat(
        F.col("task_name"), F.lit(" -> "), F.col("job_name"), F.lit(" : " + TAB),
        F.col("task_duration").cast("string"), F.lit(" ; "),
        F.col("instance_count").cast("string"), F.lit(" ; "),
        F.col("straggler_count").cast("string"),
    )
    return report.select(line.alias("line"))


def job_lines(report: DataFrame) -> DataFrame:
    """`job<TAB>tasks ; instances`."""
    line = F.concat(
        F.col("job_name"), F.lit(TAB), F.col("task_count").cast("string"), F.lit(" ; "),
        F.col("instance_count").cast("string"),
    )
    return report.select(line.alias("line"))


def peak_lines(ranked: DataFrame) -> DataFrame:
    """(peak_rank, line) with line `start<TAB>usage;duration`."""
    line = F.concat(
        F.col("peak_start").cast("string"), F.lit(TAB), double_text(F.col("usage")), F.lit(";"),
        F.col("duration").cast("string"),
    )
    return ranked.select("peak_rank", line.alias("line"))


def machine_lines(cores: DataFrame) -> DataFrame:
    """`machine<TAB>cores`."""
    line = F.concat(F.col("machine_id"), F.lit(TAB), F.col("cores").cast("string"))
    return cores.select(line.alias("line"))


def centroid_lines(history: DataFrame) -> DataFrame:
    """(iteration, cluster_id, line) with line `cluster<TAB>duration,cpu_avg,mem_avg`."""
    line = F.concat(
        F.col("cluster_id").cast("string"), F.lit(TAB),
        double_text(F.col("duration")), F.lit(","),
        double_text(F.col("cpu_avg")), F.lit(","),
        double_text(F.col("mem_avg")),
    )
    return history.select("iteration", "cluster_id", line.alias("line"))
