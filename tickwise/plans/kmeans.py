"""Resource-profile clustering over a data folder (seed set from `initial_centroids`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import kmeans, report_lines
from tickwise.plans.tables import initial_centroids, instances
from tickwise.sources.centroids import seed_centroids

#: The default seed set and step count of the k-means report.
DEFAULT_SET = "k4"
DEFAULT_ITERATIONS = 10

READ_INITIAL_CENTROIDS_SQL = """
SELECT centroid_set, CAST(line_index AS INTEGER) AS cluster_id,
       CAST(trim(split_part(line, ',', 1)) AS DOUBLE) AS duration,
       CAST(trim(split_part(line, ',', 2)) AS DOUBLE) AS cpu_avg,
       CAST(trim(split_part(line, ',', 3)) AS DOUBLE) AS mem_avg
FROM initial_centroids
"""

INSTANCE_FEATURES_SQL = """
SELECT job_name, task_name, instance_name, machine_id,
       CAST(end_time - start_time AS DOUBLE) AS duration, cpu_avg, mem_avg
FROM instances
WHERE start_time IS NOT NULL AND end_time IS NOT NULL
  AND cpu_avg IS NOT NULL AND isfinite(cpu_avg) AND mem_avg IS NOT NULL AND isfinite(mem_avg)
  AND mem_max IS NOT NULL AND isfinite(mem_max)
  AND start_time >= 0 AND start_time <= end_time
"""

ASSIGN_CLUSTERS_SQL = f"""
WITH p AS (SELECT *, ROW_NUMBER() OVER () AS pid FROM ({INSTANCE_FEATURES_SQL})),
c AS (SELECT * FROM ({READ_INITIAL_CENTROIDS_SQL}) WHERE centroid_set = 'k4'),
d AS (SELECT p.*, c.cluster_id,
             sqrt((p.duration - c.duration) * (p.duration - c.duration)
                + (p.cpu_avg - c.cpu_avg) * (p.cpu_avg - c.cpu_avg)
                + (p.mem_avg - c.mem_avg) * (p.mem_avg - c.mem_avg)) AS distance
      FROM p, c)
SELECT job_name, task_name, instance_name, machine_id, duration, cpu_avg, mem_avg,
       arg_min(cluster_id, (distance, cluster_id)) AS cluster_id, MIN(distance) AS distance
FROM d GROUP BY pid, job_name, task_name, instance_name, machine_id, duration, cpu_avg, mem_avg
"""

UPDATE_CENTROIDS_SQL = f"""
WITH a AS ({ASSIGN_CLUSTERS_SQL}),
s AS (SELECT cluster_id, SUM(duration) AS sd, SUM(cpu_avg) AS sc, SUM(mem_avg) AS sm, COUNT(*) AS n
      FROM a GROUP BY cluster_id),
c AS (SELECT * FROM ({READ_INITIAL_CENTROIDS_SQL}) WHERE centroid_set = 'k4')
SELECT c.cluster_id,
       CASE WHEN s.n IS NULL THEN c.duration ELSE (s.sd + c.duration) / (s.n + 1) END AS duration,
       CASE WHEN s.n IS NULL THEN c.cpu_avg ELSE (s.sc + c.cpu_avg) / (s.n + 1) END AS cpu_avg,
       CASE WHEN s.n IS NULL THEN c.mem_avg ELSE (s.sm + c.mem_avg) / (s.n + 1) END AS mem_avg,
       COALESCE(s.n, 0) AS point_count
FROM c LEFT JOIN s ON c.cluster_id = s.cluster_id
"""


def _distance_sql(point: str, centre: str) -> str:
    return (
        f"sqrt(({point}.duration - {centre}.duration) * ({point}.duration - {centre}.duration)"
        f" + ({point}.cpu_avg - {centre}.cpu_avg) * ({point}.cpu_avg - {centre}.cpu_avg)"
        f" + ({point}.mem_avg - {centre}.mem_avg) * ({point}.mem_avg - {centre}.mem_avg))"
    )


def kmeans_steps_sql(centroid_set: str, iterations: int, weight: float) -> tuple[str, list[str]]:
    """SQL common table expressions unrolling `iterations` k-means steps.

    Returns the WITH clause and the names of the per-step centroid tables
    (c1 .. cN), each with (cluster_id, duration, cpu_avg, mem_avg, point_count).
    """
    ctes = [
        f"p AS MATERIALIZED (SELECT *, ROW_NUMBER() OVER () AS pid FROM ({INSTANCE_FEATURES_SQL}))",
        f"c0 AS MATERIALIZED (SELECT cluster_id, duration, cpu_avg, mem_avg, 0 AS point_count "
        f"FROM ({READ_INITIAL_CENTROIDS_SQL}) WHERE centroid_set = '{centroid_set}')",
    ]
    for i in range(1, iterations + 1):
        prev = f"c{i - 1}"
        ctes.append(
            f"a{i} AS MATERIALIZED (SELECT p.pid, ANY_VALUE(p.duration) AS duration, ANY_VALUE(p.cpu_avg) AS cpu_avg, "
            f"ANY_VALUE(p.mem_avg) AS mem_avg, arg_min(k.cluster_id, ({_distance_sql('p', 'k')}, k.cluster_id)) AS cid, "
            f"MIN({_distance_sql('p', 'k')}) AS distance FROM p, {prev} k GROUP BY p.pid)"
        )
        ctes.append(
            f"c{i} AS MATERIALIZED (SELECT k.cluster_id, "
            + ", ".join(
                f"CASE WHEN s.n IS NULL THEN k.{col} ELSE (s.s_{col} + {weight} * k.{col}) / (s.n + {weight}) END AS {col}"
                for col in ("duration", "cpu_avg", "mem_avg")
            )
            + f", COALESCE(s.n, 0) AS point_count FROM {prev} k LEFT JOIN (SELECT cid, SUM(duration) AS s_duration, "
            f"SUM(cpu_avg) AS s_cpu_avg, SUM(mem_avg) AS s_mem_avg, COUNT(*) AS n FROM a{i} GROUP BY cid) s "
            f"ON s.cid = k.cluster_id)"
        )
    return "WITH " + ",\n".join(ctes), [f"c{i}" for i in range(1, iterations + 1)]


def _history_sql(centroid_set: str, iterations: int, weight: float) -> str:
    with_clause, steps = kmeans_steps_sql(centroid_set, iterations, weight)
    parts = [
        f"SELECT CAST({i} AS INTEGER) AS iteration, CAST(cluster_id AS INTEGER) AS cluster_id, duration, cpu_avg, "
        f"mem_avg, point_count FROM {name}"
        for i, name in enumerate(steps)
    ]
    return with_clause + "\n" + "\nUNION ALL\n".join(parts)


KMEANS_REPORT_SQL = _history_sql(DEFAULT_SET, DEFAULT_ITERATIONS, 1.0)
KMEANS_LLOYD_SQL = _history_sql(DEFAULT_SET, DEFAULT_ITERATIONS, 0.0)
KMEANS_K8_SQL = _history_sql("k8", DEFAULT_ITERATIONS, 1.0)

_FINAL_WITH, _FINAL_STEPS = kmeans_steps_sql(DEFAULT_SET, DEFAULT_ITERATIONS + 1, 1.0)

# Step 11 assigns every point to the tenth step's centroids.
KMEANS_ASSIGNMENTS_SQL = f"""{_FINAL_WITH}
SELECT f.job_name, f.task_name, f.instance_name, f.machine_id, f.duration, f.cpu_avg, f.mem_avg,
       CAST(a.cid AS INTEGER) AS cluster_id, a.distance
FROM a{DEFAULT_ITERATIONS + 1} a JOIN p f ON f.pid = a.pid
"""

KMEANS_CLUSTER_SUMMARY_SQL = f"""{_FINAL_WITH}
SELECT CAST(k.cluster_id AS INTEGER) AS cluster_id, COUNT(a.pid) AS point_count,
       AVG(a.duration) AS mean_duration, AVG(a.cpu_avg) AS mean_cpu_avg, AVG(a.mem_avg) AS mean_mem_avg,
       COALESCE(SUM(a.distance * a.distance), 0.0) AS sse, MAX(a.distance) AS max_distance
FROM c{DEFAULT_ITERATIONS} k LEFT JOIN a{DEFAULT_ITERATIONS + 1} a ON a.cid = k.cluster_id
GROUP BY k.cluster_id
"""

KMEANS_COST_HISTORY_SQL = (
    _FINAL_WITH
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT CAST({i - 1} AS INTEGER) AS iteration, "
        f"(SELECT SUM(distance * distance) FROM a{i + 1}) AS cost, "
        f"(SELECT MAX({_distance_sql('n', 'o')}) FROM c{i} n JOIN c{i - 1} o ON n.cluster_id = o.cluster_id) AS max_shift"
        for i in range(1, DEFAULT_ITERATIONS + 1)
    )
)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans.instance_features(instances(spark, data_dir))


def _seeds(spark: SparkSession, data_dir: str, centroid_set: str) -> list:
    return seed_centroids(initial_centroids(spark, data_dir), centroid_set)


def fit(spark: SparkSession, data_dir: str, centroid_set: str = DEFAULT_SET, **options) -> list:
    return kmeans.kmeans_fit(_points(spark, data_dir), _seeds(spark, data_dir, centroid_set), **options)


def read_initial_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return initial_centroids(spark, data_dir)


def generate_centroids(spark: SparkSession, data_dir: str, clusters: int = 4) -> DataFrame:
    """Starting centroids made from the trace itself."""
    seeds = kmeans.generate_seeds(_points(spark, data_dir), clusters)
    return spark.createDataFrame(
        [(i, *map(float, seed)) for i, seed in enumerate(seeds)], "cluster_id int, duration double, cpu_avg double, mem_avg double"
    )


def instance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(spark, data_dir)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans.assign_clusters(_points(spark, data_dir), _seeds(spark, data_dir, DEFAULT_SET))


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    history = fit(spark, data_dir, iterations=1)
    return kmeans.history_frame(spark, history).drop("iteration")


def kmeans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans.history_frame(spark, fit(spark, data_dir, iterations=DEFAULT_ITERATIONS))


def centroid_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_lines.centroid_lines(kmeans_report(spark, data_dir))


def kmeans_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans.history_frame(spark, fit(spark, data_dir, iterations=DEFAULT_ITERATIONS, anchor_weight=0.0))


def kmeans_k8(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans.history_frame(spark, fit(spark, data_dir, "k8", iterations=DEFAULT_ITERATIONS))


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    final = fit(spark, data_dir, iterations=DEFAULT_ITERATIONS)[-1].centroids
    return kmeans.assign_clusters(_points(spark, data_dir), final)


def kmeans_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    seeds = _seeds(spark, data_dir, DEFAULT_SET)
    return kmeans.cluster_summary(kmeans_assignments(spark, data_dir), len(seeds))


def kmeans_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    seeds = _seeds(spark, data_dir, DEFAULT_SET)
    history = kmeans.kmeans_fit(points, seeds, iterations=DEFAULT_ITERATIONS)
    rows = kmeans.cost_history(points, seeds, history)
    return spark.createDataFrame(rows, "iteration int, cost double, max_shift double")


def kmeans_converged(spark: SparkSession, data_dir: str, tolerance: float = 1e-6, max_steps: int = 100) -> DataFrame:
    history = fit(spark, data_dir, iterations=max_steps, tolerance=tolerance)
    last = kmeans.history_frame(spark, history[-1:]).drop("iteration")
    return last.withColumn("steps_run", F.lit(len(history)).cast("int"))


def kmeans_report_unrepaired(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir).withColumn("_pos", F.monotonically_increasing_id())
    history = kmeans.kmeans_fit_last_point(points, _seeds(spark, data_dir, DEFAULT_SET), DEFAULT_ITERATIONS)
    return kmeans.history_frame(spark, history)
