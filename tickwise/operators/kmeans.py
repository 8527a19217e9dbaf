"""Seeded k-means over instance resource profiles (duration, mean CPU, mean memory).

Points are unscaled.  A point belongs to the nearest centroid by Euclidean
distance, the lowest cluster id winning an exact tie.  One step moves each
centroid c with n assigned points of coordinate sum s to (s + w * old) / (n + w):
with anchor weight w = 1 the old centroid counts as one extra point, which damps
the step and keeps empty clusters in place; w = 0 is Lloyd's update.

Distribution: the centroids (k of them) are literals of the assignment
expression, so assignment is a projection with no join and no shuffle.  One
step is one distributed aggregation by cluster id with partial aggregation,
whose k result rows are collected; the k-by-3 centroid update is done on the
driver.  Only the three features are cached between steps.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.parse import is_finite

FEATURES = ["duration", "cpu_avg", "mem_avg"]
Centroid = tuple[float, float, float]


def instance_features(trace: DataFrame) -> DataFrame:
    """One unscaled (duration, cpu_avg, mem_avg) point per usable row.

    Needs both times, cpu_avg, mem_avg and mem_max present and finite, and
    0 <= start_time <= end_time (so start = end = 0 is accepted).
    """
    start, end = F.col("start_time"), F.col("end_time")
    usable = (
        start.isNotNull()
        & end.isNotNull()
        & is_finite(F.col("cpu_avg"))
        & is_finite(F.col("mem_avg"))
        & is_finite(F.col("mem_max"))
        & (start >= 0)
        & (start <= end)
    )
    return trace.where(usable).select(
        "job_name",
        "task_name",
        "instance_name",
        "machine_id",
        (end - start).cast("double").alias("duration"),
        "cpu_avg",
        "mem_avg",
    )


def nearest(centroids: Sequence[Centroid]) -> Column:
    """struct(distance, cluster_id, squared) of the nearest centroid.

    The minimum of structs orders by distance, then by id, which gives the
    lowest id on an exact tie.
    """
    candidates = []
    for cid, centre in enumerate(centroids):
        sq = None
        for name, coord in zip(FEATURES, centre):
            term = (F.col(name) - F.lit(float(coord))) * (F.col(name) - F.lit(float(coord)))
            sq = term if sq is None else sq + term
        candidates.append(
            F.struct(F.sqrt(sq).alias("distance"), F.lit(cid).alias("cluster_id"), sq.alias("squared"))
        )
    return F.array_min(F.array(*candidates))


def assign_clusters(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """The points with cluster_id (int) and distance to the nearest centroid."""
    best = nearest(centroids)
    return points.withColumn("_best", best).select(
        *points.columns,
        F.col("_best.cluster_id").cast("int").alias("cluster_id"),
        F.col("_best.distance").alias("distance"),
    )


@dataclass
class StepStats:
    """Per-cluster sums and counts of one assignment pass, and its total cost."""

    sums: dict[int, Centroid] = field(default_factory=dict)
    counts: dict[int, int] = field(default_factory=dict)
    cost: float = 0.0


def assignment_stats(points: DataFrame, centroids: Sequence[Centroid]) -> StepStats:
    """Assign every point and aggregate per cluster: one job, k rows collected."""
    best = nearest(centroids)
    rows = (
        points.select(best.alias("_best"), *FEATURES)
        .groupBy(F.col("_best.cluster_id").alias("cluster_id"))
        .agg(
            *[F.sum(c).alias(c) for c in FEATURES],
            F.count("*").alias("n"),
            F.sum("_best.squared").alias("cost"),
        )
        .collect()
    )
    stats = StepStats()
    for r in rows:
        stats.sums[r.cluster_id] = (r.duration, r.cpu_avg, r.mem_avg)
        stats.counts[r.cluster_id] = r.n
        stats.cost += r.cost
    return stats


def move_centroids(centroids: Sequence[Centroid], stats: StepStats, anchor_weight: float) -> list[Centroid]:
    """(sum + w * old) / (n + w) per coordinate; a cluster with no point stays."""
    moved = []
    for cid, old in enumerate(centroids):
        n = stats.counts.get(cid, 0)
        if n == 0:
            moved.append(tuple(old))
            continue
        s = stats.sums[cid]
        moved.append(tuple((s[j] + anchor_weight * old[j]) / (n + anchor_weight) for j in range(3)))
    return moved


def shift(a: Centroid, b: Centroid) -> float:
    return sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5


@dataclass
class Iteration:
    """Centroids after one step, with the points assigned in that step."""

    iteration: int
    centroids: list[Centroid]
    counts: list[int]
    cost_before: float
    max_shift: float


def kmeans_fit(
    points: DataFrame,
    seeds: Sequence[Centroid],
    iterations: int = 10,
    anchor_weight: float = 1.0,
    tolerance: float | None = None,
    start_iteration: int = 0,
    on_iteration=None,
) -> list[Iteration]:
    """Run k-means steps from `seeds` and keep every iteration's centroids.

    Runs `iterations` steps, or stops early once no centroid moves by more than
    `tolerance` when a tolerance is given.  `on_iteration(it)` is called after
    each step (used to write and checkpoint progress); `start_iteration` numbers
    the first step when resuming.
    """
    features = points.select(*FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    history: list[Iteration] = []
    current = [tuple(map(float, c)) for c in seeds]
    try:
        for step in range(iterations):
            stats = assignment_stats(features, current)
            moved = move_centroids(current, stats, anchor_weight)
            largest = max((shift(a, b) for a, b in zip(moved, current)), default=0.0)
            it = Iteration(
                iteration=start_iteration + step,
                centroids=moved,
                counts=[stats.counts.get(i, 0) for i in range(len(current))],
                cost_before=stats.cost,
                max_shift=largest,
            )
            history.append(it)
            if on_iteration is not None:
                on_iteration(it)
            current = moved
            if tolerance is not None and largest <= tolerance:
                break
    finally:
        features.unpersist()
    return history


def generate_seeds(points: DataFrame, clusters: int = 4, drawn: int = 400, starts: int = 16, steps: int = 10) -> list[Centroid]:
    """Starting centroids from the points alone: at most `clusters` of them, all different.

    A few hundred points stand for all: half of a point's chance to be drawn is
    the same for all, half grows with its squared distance from the mean, and the
    drawn points weigh the less the likelier they were (a lightweight coreset,
    Bachem et al., 2018).  Of several clusterings of the drawn points the
    cheapest is taken, and plain k-means steps over all points settle it.
    """
    usual = points.groupBy(*FEATURES).agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = usual.agg(F.sum("n").alias("n"), *[(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(c) for c in FEATURES]).first()
        if not total.n:
            return []
        apart = sum((F.col(c) - F.lit(total[c])) ** 2 for c in FEATURES)
        spread = usual.agg(F.sum(apart * F.col("n"))).first()[0] or 1.0
        chance = F.col("n") * (F.lit(0.5 / total.n) + apart * F.lit(0.5 / spread))
        # The smallest of such waiting times are a draw by chance, here a repeatable one.
        evenly = (F.pmod(F.xxhash64(*FEATURES), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
        rows = usual.select(*FEATURES, (F.col("n") / chance).alias("weight"), (-F.log(evenly) / chance).alias("wait"))
        sample = rows.orderBy("wait", *FEATURES).limit(max(drawn, clusters)).collect()
    finally:
        usual.unpersist()
    drawn_points = [(r.duration, r.cpu_avg, r.mem_avg) for r in sample]
    if len(sample) <= clusters:
        return drawn_points
    rng = random.Random(0)
    _, best = min(_cluster_weighted(drawn_points, [r.weight for r in sample], clusters, rng) for _ in range(starts))
    return kmeans_fit(points, best, iterations=steps, anchor_weight=0.0)[-1].centroids


def _cluster_weighted(
    points: list[Centroid], weights: list[float], clusters: int, rng: random.Random, steps: int = 12
) -> tuple[float, list[Centroid]]:
    """Cost and centroids of a few hundred weighted points, started from points drawn far apart."""

    def squared(p: Centroid, c: Centroid) -> float:
        return sum((x - y) ** 2 for x, y in zip(p, c))

    centres = rng.choices(points, weights)
    while len(centres) < clusters:
        centres += rng.choices(points, [w * min(squared(p, c) for c in centres) for p, w in zip(points, weights)])
    cost = 0.0
    for _ in range(steps):
        sums = [[0.0, 0.0, 0.0, 0.0] for _ in centres]
        cost = 0.0
        for p, w in zip(points, weights):
            distance, own = min((squared(p, c), i) for i, c in enumerate(centres))
            cost += w * distance
            sums[own] = [a + w * b for a, b in zip(sums[own], (*p, 1.0))]
        centres = [(a / n, b / n, c / n) if n else old for (a, b, c, n), old in zip(sums, centres)]
    return cost, centres


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("duration", T.DoubleType()),
        T.StructField("cpu_avg", T.DoubleType()),
        T.StructField("mem_avg", T.DoubleType()),
        T.StructField("point_count", T.LongType(), False),
    ]
)


def history_frame(spark: SparkSession, history: Sequence[Iteration]) -> DataFrame:
    """(iteration, cluster_id, duration, cpu_avg, mem_avg, point_count): k rows per iteration."""
    rows = [
        (it.iteration, cid, c[0], c[1], c[2], it.counts[cid])
        for it in history
        for cid, c in enumerate(it.centroids)
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def cost_history(points: DataFrame, seeds: Sequence[Centroid], history: Sequence[Iteration]) -> list[tuple[int, float, float]]:
    """(iteration, cost, max_shift): cost of each iteration's centroids over all points.

    Step i + 1 already measured the cost of iteration i's centroids while
    assigning; only the last iteration needs one more pass.
    """
    out = []
    for pos, it in enumerate(history):
        if pos + 1 < len(history):
            cost = history[pos + 1].cost_before
        else:
            cost = assignment_stats(points.select(*FEATURES), it.centroids).cost
        out.append((it.iteration, cost, it.max_shift))
    return out


def cluster_summary(assignments: DataFrame, k: int) -> DataFrame:
    """Per cluster id 0..k-1: size, plain member means, sum of squared distances, largest distance."""
    spark = assignments.sparkSession
    agg = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("point_count"),
        F.avg("duration").alias("mean_duration"),
        F.avg("cpu_avg").alias("mean_cpu_avg"),
        F.avg("mem_avg").alias("mean_mem_avg"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"),
        F.max("distance").alias("max_distance"),
    )
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster_id"))
    return ids.join(agg, "cluster_id", "left").select(
        "cluster_id",
        F.coalesce(F.col("point_count"), F.lit(0)).cast("bigint").alias("point_count"),
        "mean_duration",
        "mean_cpu_avg",
        "mean_mem_avg",
        F.coalesce(F.col("sse"), F.lit(0.0)).alias("sse"),
        "max_distance",
    )


def kmeans_fit_last_point(
    points: DataFrame, seeds: Sequence[Centroid], iterations: int = 10, position: str = "_pos"
) -> list[Iteration]:
    """A defective update kept for comparison: the last point seen, divided by the count.

    The count includes the one anchor point per cluster, so a cluster's new
    centroid is last_point / (n + 1), and an empty cluster keeps its centroid.
    "Last" is the point with the largest `position`, a column fixing the order
    in which points are seen (table order), which makes the result repeatable.
    """
    features = points.select(*FEATURES, position).persist(StorageLevel.MEMORY_AND_DISK)
    history: list[Iteration] = []
    current = [tuple(map(float, c)) for c in seeds]
    try:
        for step in range(iterations):
            best = nearest(current)
            rows = (
                features.select(best.alias("_best"), *FEATURES, position)
                .groupBy(F.col("_best.cluster_id").alias("cluster_id"))
                .agg(
                    F.max_by(F.struct(*FEATURES), F.col(position)).alias("last"),
                    F.count("*").alias("n"),
                )
                .collect()
            )
            seen = {r.cluster_id: r for r in rows}
            moved = []
            for cid, old in enumerate(current):
                r = seen.get(cid)
                if r is None:
                    moved.append(tuple(old))
                else:
                    moved.append(tuple(v / (r.n + 1) for v in (r.last.duration, r.last.cpu_avg, r.last.mem_avg)))
            history.append(
                Iteration(
                    iteration=step,
                    centroids=moved,
                    counts=[seen[i].n if i in seen else 0 for i in range(len(current))],
                    cost_before=0.0,
                    max_shift=max(shift(a, b) for a, b in zip(moved, current)),
                )
            )
            current = moved
    finally:
        features.unpersist()
    return history
