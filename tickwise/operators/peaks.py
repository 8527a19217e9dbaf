"""Peak detection with the all-time-high rule, and peak ranking.

Walk a load series in tick order keeping B = max(0, every earlier load).  A row
(t, v) is a *rise* when v > B: it opens a peak at t - 1 unless one is open and
adds v to the peak's usage.  A *flat* row (v = B) discards the open peak.  A
*drop* (v < B) emits the open peak, if any, with duration t - peak_start.  A
peak still open at the end of the series is lost; missing ticks are skipped.

The walk is stateful but reduces to two ordered scans and a grouping.  Let run
be the number of non-rise rows strictly before a row.  Each run is then some
rises followed by at most one non-rise row that closes it; a run yields a peak
when it has a rise and its closing row is a drop.  Both scans are bucketed
(tickwise.operators.scan), so even a single cluster-wide series is processed in
parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.scan import DEFAULT_WIDTH, running_totals


def rank_order() -> list:
    """Peak order: usage descending, then start ascending, then duration descending."""
    return [F.desc("usage"), F.asc("peak_start"), F.desc("duration")]


def detect_peaks(
    series: DataFrame,
    keys: Sequence[str] = (),
    tick: str = "tick",
    value: str = "load",
    width: int | None = DEFAULT_WIDTH,
    with_top: bool = False,
    amount: str | None = None,
) -> DataFrame:
    """(keys..., peak_start, usage, duration) for a series with one row per (keys, tick).

    Loads that were summed should be exact (decimals), so that equal ones compare
    equal.  Usage is the sum of `amount`, the column `value` by default.  with_top adds peak_tick and peak_load,
    the last rising tick and its load, which is the peak's highest point since
    every rise sets a new record.
    """
    keys = list(keys)
    base = series.select(*keys, F.col(tick).alias("tick"), F.col(value).alias("v"), F.col(amount or value).alias("amount"))
    with_record = running_totals(base, keys, "tick", maxes={"_b": "v"}, exclusive=True, width=width)
    b = F.greatest(F.coalesce(F.col("_b"), F.lit(0)), F.lit(0))
    carried = ["_bucket"] if "_bucket" in with_record.columns else []
    classified = with_record.select(
        *keys,
        "tick",
        "v",
        "amount",
        *carried,
        (F.col("v") > b).alias("_rise"),
        (F.col("v") < b).alias("_drop"),
    ).withColumn("_non_rise", F.when(F.col("_rise"), 0).otherwise(1))
    with_run = running_totals(classified, keys, "tick", sums={"_run": "_non_rise"}, exclusive=True, width=width)
    runs = with_run.groupBy(*keys, "_run").agg(
        F.min(F.when(F.col("_rise"), F.col("tick"))).alias("_first_rise"),
        F.sum(F.when(F.col("_rise"), F.col("amount"))).alias("usage"),
        F.max(F.when(F.col("_drop"), F.col("tick"))).alias("_drop_tick"),
        F.max(F.when(F.col("_rise"), F.col("tick"))).alias("peak_tick"),
        F.max(F.when(F.col("_rise"), F.col("v"))).alias("peak_load"),
    )
    peak_start = F.col("_first_rise") - 1
    top = ["peak_tick", "peak_load"] if with_top else []
    return runs.where(F.col("_first_rise").isNotNull() & F.col("_drop_tick").isNotNull()).select(
        *keys,
        peak_start.alias("peak_start"),
        "usage",
        (F.col("_drop_tick") - peak_start).alias("duration"),
        *top,
    )


def segment_probe_ticks(segments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The first two ticks of each constant-load segment: (keys..., tick, load).

    Within a segment, the second tick is never a rise: it discards a peak the
    first tick opened (a plateau) or changes nothing, and after it no peak is
    open, so later ticks of the segment change nothing either.  Peaks of the
    full tick series therefore equal peaks of these probe ticks.
    """
    last = F.least(F.col("seg_end") - 1, F.col("seg_start") + 1)
    return segments.select(*keys, F.explode(F.sequence(F.col("seg_start"), last)).alias("tick"), "load")


def peak_segments(segments: DataFrame, part: Sequence[str]) -> DataFrame:
    """The segments that decide the peaks of a series, found in each piece of it (`part`) alone.

    A rise is higher than all before it in its piece.  Only the segment after such
    a one can close a peak that it opened, or the first of the next piece.  The
    others change nothing, and on a busy series they are most.
    """
    earlier = Window.partitionBy(*part).orderBy("seg_start")
    highest = F.max("load").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    marked = segments.withColumn("_record", F.coalesce(F.col("load") > highest, F.lit(True)))
    marked = marked.withColumn("_after", F.lag("_record", 1, False).over(earlier))
    return marked.where("_record OR _after").drop("_record", "_after")


def rank_peaks(peaks: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add peak_rank = 1, 2, ... by usage descending, start ascending, duration descending.

    Without keys this numbers the whole peak list, which is small: there is at
    most one peak per new all-time high.
    """
    w = Window.partitionBy(*keys).orderBy(*rank_order())
    cols = [c for c in peaks.columns if c not in keys]
    return peaks.select(*keys, F.row_number().over(w).cast("bigint").alias("peak_rank"), *cols)


def with_double_usage(peaks: DataFrame) -> DataFrame:
    return peaks.withColumn("usage", F.col("usage").cast("double"))
