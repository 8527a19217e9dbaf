"""Per-machine capacity: peak simultaneous load, core estimates and usage.

All results are computed from the per-machine constant-load segments of the
maximum-CPU sweep (tickwise.operators.load); nothing is expanded to ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.operators.load import machine_segments


def cores_for(peak_load: Column, cpu_per_core: float = 100.0) -> Column:
    """Whole cores for a peak load: ceil(load / cpu_per_core) when positive, else 0.

    The division is done in doubles so that 100.000001 still needs two cores.
    """
    return F.when(peak_load > 0, F.ceil(peak_load / F.lit(float(cpu_per_core)))).otherwise(F.lit(0)).cast("bigint")


def machine_cores(trace: DataFrame, cpu_per_core: float = 100.0, width: int | None = None) -> DataFrame:
    """(machine_id, peak_load, cores) for every machine with a usable interval."""
    return cores_from_segments(machine_segments(trace, width), cpu_per_core)


def cores_from_segments(segments: DataFrame, cpu_per_core: float = 100.0) -> DataFrame:
    """(machine_id, peak_load, cores) from constant-load segments."""
    peak = segments.groupBy("machine_id").agg(F.max("load").cast("double").alias("peak_load"))
    return peak.select("machine_id", "peak_load", cores_for(F.col("peak_load"), cpu_per_core).alias("cores"))


def cores_histogram(cores: DataFrame) -> DataFrame:
    """(cores, machine_count): how many machines need each number of cores."""
    return cores.groupBy("cores").agg(F.count("*").alias("machine_count"))


def machine_peak_tick(trace: DataFrame, width: int | None = None) -> DataFrame:
    """(machine_id, peak_load, first_peak_tick, peak_ticks): when and how long each machine peaked."""
    seg = machine_segments(trace, width)
    peak = seg.groupBy("machine_id").agg(F.max("load").alias("_peak"))
    at_peak = seg.join(peak, "machine_id").where(F.col("load") == F.col("_peak"))
    return at_peak.groupBy("machine_id").agg(
        F.first("_peak").cast("double").alias("peak_load"),
        F.min("seg_start").alias("first_peak_tick"),
        F.sum(F.col("seg_end") - F.col("seg_start")).alias("peak_ticks"),
    )


def machine_usage_summary(trace: DataFrame, cpu_per_core: float = 100.0, width: int | None = None) -> DataFrame:
    """(machine_id, busy_ticks, core_seconds, mean_busy_load, peak_load, cores)."""
    seg = machine_segments(trace, width)
    length = F.col("seg_end") - F.col("seg_start")
    agg = seg.groupBy("machine_id").agg(
        F.sum(length).alias("busy_ticks"),
        F.sum(F.col("load") * length).alias("_total"),
        F.max("load").cast("double").alias("peak_load"),
    )
    total = F.col("_total").cast("double")
    return agg.select(
        "machine_id",
        "busy_ticks",
        (total / F.lit(float(cpu_per_core))).alias("core_seconds"),
        (total / F.col("busy_ticks")).alias("mean_busy_load"),
        "peak_load",
        cores_for(F.col("peak_load"), cpu_per_core).alias("cores"),
    )
