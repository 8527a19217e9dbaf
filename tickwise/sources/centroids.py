"""Seed centroids for k-means.

A seed file holds one `duration, cpu_avg, mem_avg` line per cluster, with or
without spaces after the commas; the cluster id is the 0-based line number.
Seed sets are tiny (a handful of lines), so they are collected to the driver
and turned into literals of the assignment expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Centroid = tuple[float, float, float]


def parse_centroid_lines(lines: DataFrame) -> DataFrame:
    """(centroid_set, cluster_id, duration, cpu_avg, mem_avg) from the stored seed lines."""
    parts = F.split(F.col("line"), ",", -1)
    coords = [
        F.trim(F.get(parts, i)).try_cast("double").alias(name)
        for i, name in enumerate(["duration", "cpu_avg", "mem_avg"])
    ]
    return lines.select(
        "centroid_set",
        F.col("line_index").cast("int").alias("cluster_id"),
        *coords,
    )


def seed_centroids(centroids: DataFrame, centroid_set: str) -> list[Centroid]:
    """The centroids of one set in cluster-id order, collected (a set has a few rows)."""
    rows = (
        centroids.where(F.col("centroid_set") == centroid_set)
        .orderBy("cluster_id")
        .select("cluster_id", "duration", "cpu_avg", "mem_avg")
        .collect()
    )
    ids = [r.cluster_id for r in rows]
    if ids != list(range(len(ids))):
        raise ValueError(f"centroid set {centroid_set!r} must number its lines 0..k-1, got {ids}")
    return [(float(r.duration), float(r.cpu_avg), float(r.mem_avg)) for r in rows]


def read_seed_file(spark: SparkSession, path: str) -> list[Centroid]:
    """Centroids from a seed text file; line i is cluster i.

    The file is read whole so that line order, which defines the ids, is kept.
    """
    texts = spark.read.text(path, wholetext=True).collect()
    if len(texts) != 1:
        raise ValueError(f"seed file {path!r} must be a single file")
    seeds = []
    for line in texts[0].value.splitlines():
        if not line.strip():
            continue
        values = [float(v.strip()) for v in line.split(",")]
        if len(values) != 3:
            raise ValueError(f"seed line {line!r} must hold three numbers")
        seeds.append((values[0], values[1], values[2]))
    return seeds
