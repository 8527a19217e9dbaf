"""CPU load series: cluster-wide and per machine, by sweeping interval end points.

An instance running over the half-open tick range [start_time, end_time) adds
its CPU to every tick it covers.  Expanding each instance into one row per tick
costs `end - start` rows per instance.  The sweep instead emits two change rows
per instance, (start, +cpu, +1) and (end, -cpu, -1), sums them per tick (a
partial aggregate, so hot ticks collapse map-side) and takes running sums in
tick order.  Between two consecutive change ticks the load is constant: a
*segment*.  A segment whose running instance count is zero is idle time, which
keeps an idle tick (no row) apart from a busy tick with zero load.  Only the
series that must list every tick expands segments to ticks.

CPU values are summed as exact decimals (see tickwise.functions.exact).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.exact import EXACT_TYPE, exact
from tickwise.functions.parse import is_finite
from tickwise.operators.scan import BUCKET, DEFAULT_WIDTH, bucket_of, running_totals, small_tasks
from tickwise.sources.storage import materialize

METRICS = {"avg": "cpu_avg", "max": "cpu_max"}


def cpu_intervals(trace: DataFrame, metric: str = "avg") -> DataFrame:
    """Each instance's half-open run time with its mean ("avg") or maximum ("max") CPU.

    Keeps rows with both times present, start_time < end_time and a finite value
    of the chosen metric; negative times and zero CPU stay.  A missing machine is
    the empty-string machine.
    """
    cpu = METRICS[metric]
    return trace.where(
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("start_time") < F.col("end_time"))
        & is_finite(F.col(cpu))
    ).select(
        "job_name",
        "task_name",
        "instance_name",
        F.coalesce(F.col("machine_id"), F.lit("")).alias("machine_id"),
        "start_time",
        "end_time",
        F.col(cpu).alias("cpu"),
    )


def run_intervals(trace: DataFrame) -> DataFrame:
    """Every run with usable times, whatever its metrics (for concurrency and idle time)."""
    return trace.where(
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("start_time") < F.col("end_time"))
    ).select(
        F.coalesce(F.col("machine_id"), F.lit("")).alias("machine_id"),
        "start_time",
        "end_time",
    )


#: Ticks per chunk when expanding a range: no generated array is longer than this.
EXPAND_CHUNK = 4096


def explode_range(df: DataFrame, start: str, end: str, out: str = "tick", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per integer in [start, end) for each row of `df`, in column `out`.

    The range is cut into chunks first, so a very long interval never becomes one
    huge in-memory array.
    """
    step = F.lit(chunk).cast("bigint")
    chunked = df.withColumn(
        "_chunk", F.explode(F.sequence(F.col(start), F.col(end) - 1, step))
    )
    last = F.least(F.col("_chunk") + step, F.col(end)) - 1
    return chunked.withColumn(out, F.explode(F.sequence(F.col("_chunk"), last))).drop("_chunk")


def cut_intervals(intervals: DataFrame, width: int) -> DataFrame:
    """The intervals cut at every multiple of `width` ticks, the pieces numbered by the column `_bucket`."""
    size = F.lit(int(width)).cast("bigint")
    spans = intervals.withColumn("_last", F.col("end_time") - 1)
    spans = spans.withColumn("_from", bucket_of("start_time", width)).withColumn("_to", bucket_of("_last", width) + 1)
    pieces = explode_range(spans, "_from", "_to", BUCKET)
    pieces = pieces.withColumn("start_time", F.greatest("start_time", F.col(BUCKET) * size))
    return pieces.withColumn("end_time", F.least("end_time", F.col(BUCKET) * size + size))


#: Longest piece, in ticks, of an interval that is expanded within one task.
PIECE_TICKS = 256


def expand_ticks(intervals: DataFrame) -> DataFrame:
    """One (machine_id, tick, cpu) row per tick of every interval; nothing is summed.

    The rows are many times the intervals, so a file read by few tasks, or one with
    long intervals in one place, would leave most cores idle.  Intervals are cut into
    short pieces, and these are dealt evenly to tasks.  They are dealt by time, since
    files with few different ticks are small; pieces that start together are told
    apart by their number, so that a tick where very many start is dealt out too.
    """
    pieces = cut_intervals(intervals, PIECE_TICKS).select("machine_id", "start_time", "end_time", "cpu")
    numbered = pieces.withColumn("_piece", F.monotonically_increasing_id())
    dealt = numbered.repartitionByRange(small_tasks(intervals), "start_time", "_piece")
    ticks = F.explode(F.sequence("start_time", F.col("end_time") - 1))
    return dealt.select("machine_id", ticks.alias("tick"), "cpu")


def change_rows(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Two change rows per interval: (keys..., tick, d_load, d_active) at its start and end.

    Intervals without a `cpu` column change only the running count.
    """
    has_cpu = "cpu" in intervals.columns
    cpu = exact(F.col("cpu")) if has_cpu else F.lit(0).cast(EXACT_TYPE)
    start = F.struct(
        F.col("start_time").alias("tick"), cpu.alias("d_load"), F.lit(1).cast("bigint").alias("d_active")
    )
    end = F.struct(
        F.col("end_time").alias("tick"), (-cpu).alias("d_load"), F.lit(-1).cast("bigint").alias("d_active")
    )
    return intervals.select(*keys, F.inline(F.array(start, end)))


def sum_changes(changes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Net change of load and running count per change tick (a partial aggregate)."""
    return changes.groupBy(*keys, "tick").agg(
        F.sum("d_load").alias("d_load"), F.sum("d_active").alias("d_active")
    )


def load_changes(intervals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Net change of load and of running instances at each change tick (per key).

    With keys, few changes share a tick.  They are dealt before they are summed, so
    that no task holds a sum for nearly every row of its part of the file.
    """
    changes = change_rows(intervals, keys)
    return sum_changes(changes.repartition(*keys, "tick") if keys else changes, keys)


def segments_from_changes(
    changes: DataFrame, keys: Sequence[str] = (), width: int | None = DEFAULT_WIDTH
) -> DataFrame:
    """Constant-load busy segments from summed change rows (see load_segments)."""
    scanned = running_totals(
        changes,
        keys,
        "tick",
        sums={"load": "d_load", "active": "d_active"},
        next_order="next_tick",
        width=width,
    )
    return scanned.where(F.col("active") > 0).select(
        *keys,
        F.col("tick").alias("seg_start"),
        F.col("next_tick").alias("seg_end"),
        "load",
        "active",
    )


def cut_segments(
    intervals: DataFrame, keys: Sequence[str], width: int = DEFAULT_WIDTH, partitions: int | None = None
) -> DataFrame:
    """Constant-load busy segments per key (see load_segments), cut at every `width` ticks.

    Runs are cut there first, so that each piece of a series is summed by itself, in
    one sort.  No task holds a whole series, however long it is.  The pieces are
    numbered by the column `_bucket`, and dealt to so many `partitions`, if given.
    """
    pieces = cut_intervals(intervals, width)
    part = [*keys, BUCKET]
    changes = change_rows(pieces, part)
    if partitions:
        changes = changes.repartition(partitions, *part)
    scanned = running_totals(
        changes, part, "tick", sums={"load": "d_load", "active": "d_active"}, next_order="next_tick", width=None
    )
    # Of the changes at one tick, the last has them all in its sums and sees a later tick.
    return scanned.where((F.col("active") > 0) & (F.col("next_tick") > F.col("tick"))).select(
        *part, F.col("tick").alias("seg_start"), F.col("next_tick").alias("seg_end"), "load", "active"
    )


def load_segments(
    intervals: DataFrame, keys: Sequence[str] = (), width: int | None = DEFAULT_WIDTH
) -> DataFrame:
    """Constant-load busy stretches: (keys..., seg_start, seg_end, load, active).

    Each row covers ticks seg_start <= t < seg_end, during which `active`
    intervals run with exact summed CPU `load` (a decimal).  Idle stretches
    are absent.  Adjacent segments may share a load when only the instance count
    changed between them, or where the series of a key is cut.
    """
    if keys:
        return cut_segments(intervals, keys, width or DEFAULT_WIDTH).drop(BUCKET)
    return segments_from_changes(load_changes(intervals), width=width)


def segments_to_ticks(segments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Expand segments to one row per tick: (keys..., tick, load, active)."""
    return explode_range(segments, "seg_start", "seg_end").select(*keys, "tick", "load", "active")


def cluster_load(trace: DataFrame, metric: str = "avg", width: int = DEFAULT_WIDTH) -> DataFrame:
    """(tick, cpu_load): summed CPU of all instances running at each busy tick."""
    ticks = segments_to_ticks(load_segments(cpu_intervals(trace, metric), width=width))
    return ticks.select("tick", F.col("load").cast("double").alias("cpu_load"))


def machine_segments(trace: DataFrame, width: int | None = None) -> DataFrame:
    """Per-machine constant-load segments on maximum CPU."""
    return load_segments(cpu_intervals(trace, "max"), keys=["machine_id"], width=width)


def machine_load(trace: DataFrame, width: int | None = None) -> DataFrame:
    """(machine_id, tick, cpu_load): summed maximum CPU per machine and busy tick."""
    ticks = segments_to_ticks(machine_segments(trace, width), keys=["machine_id"])
    return ticks.select("machine_id", "tick", F.col("load").cast("double").alias("cpu_load"))


def cluster_concurrency(trace: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """(tick, running): number of runs covering each busy tick, metrics ignored."""
    ticks = segments_to_ticks(load_segments(run_intervals(trace).drop("machine_id"), width=width))
    return ticks.select("tick", F.col("active").alias("running"))


def cluster_idle_gaps(trace: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """(gap_start, gap_end, length): idle stretches between the first and last busy tick.

    After the changes at a tick, a running count of zero starts an idle stretch
    that lasts until the next change tick; the last change tick has no successor.
    """
    scanned = running_totals(
        load_changes(run_intervals(trace).drop("machine_id")),
        [],
        "tick",
        sums={"active": "d_active"},
        next_order="next_tick",
        width=width,
    )
    return scanned.where((F.col("active") == 0) & F.col("next_tick").isNotNull()).select(
        F.col("tick").alias("gap_start"),
        F.col("next_tick").alias("gap_end"),
        (F.col("next_tick") - F.col("tick")).alias("length"),
    )


def machine_idle_gaps(trace: DataFrame) -> DataFrame:
    """(machine_id, gap_start, gap_end, length): idle stretches of each machine.

    A machine is busy at a tick when any run with usable times covers it,
    whatever its metrics.  Gaps lie strictly between the machine's first and
    last busy tick.  Each machine's changes are scanned in one window partition.
    """
    keys = ["machine_id"]
    scanned = running_totals(
        load_changes(run_intervals(trace), keys),
        keys,
        "tick",
        sums={"active": "d_active"},
        next_order="next_tick",
        width=None,
    )
    return scanned.where((F.col("active") == 0) & F.col("next_tick").isNotNull()).select(
        "machine_id",
        F.col("tick").alias("gap_start"),
        F.col("next_tick").alias("gap_end"),
        (F.col("next_tick") - F.col("tick")).alias("length"),
    )


def cluster_load_segments(
    trace: DataFrame, metric: str = "avg", width: int = DEFAULT_WIDTH
) -> DataFrame:
    """(seg_start, seg_end, cpu_load): maximal runs of consecutive busy ticks with equal load.

    A change tick opens a new run when the stretch before it was idle or had a
    different load; the run ends at the next such opening or at the next idle
    stretch.
    """
    changes = load_changes(cpu_intervals(trace, metric))
    scanned = running_totals(
        changes, [], "tick", sums={"load": "d_load", "active": "d_active"}, width=width
    )
    # The series of change ticks is small; storing it keeps the two later scans
    # from re-deriving it from the trace.
    scanned = materialize(scanned.drop("_bucket"))
    with_prev = running_totals(scanned, [], "tick", previous=["load", "active"], width=width)
    opens = (F.col("active") > 0) & (
        F.col("prev_active").isNull()
        | (F.col("prev_active") == 0)
        | (F.col("prev_load") != F.col("load"))
    )
    boundaries = with_prev.where(opens | (F.col("active") == 0)).select(
        "tick", "load", "active", opens.alias("opens")
    )
    ends = running_totals(boundaries, [], "tick", next_order="next_boundary", width=width)
    return ends.where("opens").select(
        F.col("tick").alias("seg_start"),
        F.col("next_boundary").alias("seg_end"),
        F.col("load").cast("double").alias("cpu_load"),
    )


def cluster_load_hourly(
    trace: DataFrame, metric: str = "avg", hour_ticks: int = 3600, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """(hour, active_ticks, mean_load, max_load) of the cluster load, from segments.

    Segments are split at hour boundaries rather than expanded to ticks.
    """
    seg = load_segments(cpu_intervals(trace, metric), width=width)
    h = F.lit(hour_ticks).cast("bigint")
    first_hour = F.expr(f"(seg_start - pmod(seg_start, {hour_ticks}L)) div {hour_ticks}L")
    last_hour = F.expr(f"((seg_end - 1) - pmod(seg_end - 1, {hour_ticks}L)) div {hour_ticks}L")
    parts = seg.select("seg_start", "seg_end", "load", F.explode(F.sequence(first_hour, last_hour)).alias("hour"))
    ticks = F.least(F.col("seg_end"), (F.col("hour") + 1) * h) - F.greatest(F.col("seg_start"), F.col("hour") * h)
    per_hour = parts.groupBy("hour").agg(
        F.sum(ticks).alias("active_ticks"),
        F.sum(F.col("load") * ticks).alias("_total"),
        F.max("load").alias("_max"),
    )
    return per_hour.select(
        "hour",
        "active_ticks",
        (F.col("_total").cast("double") / F.col("active_ticks")).alias("mean_load"),
        F.col("_max").cast("double").alias("max_load"),
    )


def cluster_load_quantiles(
    trace: DataFrame, metric: str = "avg", accuracy: int = 10000, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Busy-tick count, approximate 50/90/99th percentile loads and the exact maximum.

    Percentiles come from Spark's mergeable quantile summaries; with accuracy a
    the rank error is at most n / a.
    """
    load = cluster_load(trace, metric, width)
    q = F.percentile_approx("cpu_load", [0.5, 0.9, 0.99], accuracy)
    return load.agg(F.count("*").alias("tick_count"), q.alias("_q"), F.max("cpu_load").alias("max_load")).select(
        "tick_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "max_load",
    )
