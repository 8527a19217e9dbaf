"""All five reports over one trace, and their figures in one table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import capacity, jobs, kmeans, tasks
from tickwise.operators.kmeans import Centroid
from tickwise.plans.peaks import ranked_cluster_peaks
from tickwise.plans.tables import initial_centroids, trace_lines
from tickwise.sources.centroids import seed_centroids
from tickwise.sources.storage import materialize
from tickwise.sources.trace import parse_trace_lines


@dataclass
class Reports:
    """The report tables by name, each with the columns that say which row it is."""

    tasks: DataFrame
    jobs: DataFrame
    peaks: DataFrame
    machines: DataFrame
    centroids: DataFrame

    KEYS = {
        "tasks": ("job_name", "task_name"),
        "jobs": ("job_name",),
        "peaks": ("peak_start",),
        "machines": ("machine_id",),
        "centroids": ("iteration", "cluster_id"),
    }

    def figures(self) -> DataFrame:
        """(report, subject, item, measure, value): one row for every figure of every report row."""
        parts = []
        for name, key in self.KEYS.items():
            report = getattr(self, name)
            measures = [
                F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in key
            ]
            subject, item = F.col(key[0]).cast("string"), F.col(key[1]).cast("string") if len(key) > 1 else F.lit("")
            parts.append(
                report.select(F.lit(name).alias("report"), subject.alias("subject"), item.alias("item"), F.inline(F.array(*measures)))
            )
        return reduce(DataFrame.unionByName, parts)


def build_reports(trace: DataFrame, seeds: list[Centroid], iterations: int = 10) -> Reports:
    """Every report over one trace; the trace is stored first, so that it is read and parsed once."""
    trace = materialize(trace)
    history = kmeans.kmeans_fit(kmeans.instance_features(trace), seeds, iterations=iterations)
    return Reports(
        tasks=tasks.task_list(trace),
        jobs=jobs.job_list(trace),
        peaks=ranked_cluster_peaks(trace, "avg"),
        machines=capacity.machine_cores(trace),
        centroids=kmeans.history_frame(trace.sparkSession, history),
    )


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of all reports over the delivered lines, with the k-means of centroid set k4."""
    seeds = seed_centroids(initial_centroids(spark, data_dir), "k4")
    return build_reports(parse_trace_lines(trace_lines(spark, data_dir), keep=()), seeds).figures()
