"""Loading the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.centroids import parse_centroid_lines
from tickwise.sources.trace import load_instances


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed instance trace."""
    return load_instances(spark, table_path(data_dir, "instances"))


def trace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered trace lines: (file_name, line_no, line)."""
    return spark.read.parquet(table_path(data_dir, "trace_lines")).select("file_name", "line_no", "line")


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitored per-tick loads: (series_id, tick, cpu_load)."""
    return spark.read.parquet(table_path(data_dir, "load_series")).select("series_id", "tick", "cpu_load")


def initial_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed centroid sets: (centroid_set, cluster_id, duration, cpu_avg, mem_avg)."""
    lines = spark.read.parquet(table_path(data_dir, "initial_centroids"))
    return parse_centroid_lines(lines)
