"""Lasting levels of a series: the cut into segments that explains it best."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.parse import is_finite


def best_cut(loads: np.ndarray, least: int = 60, penalty: float = 0.05) -> list[int]:
    """Where the segments of the cheapest cut begin.

    The cost is the sum of the segments' squared distances from their means, and
    `penalty` times that of the whole series for each segment after the first.
    Fewer segments win ties, then the earlier boundary.

    The best cut of the rest of the series is found from the end on.  A boundary
    that costs more than starting anew at a later point stays behind in all
    that follows, and is dropped.
    """
    size = len(loads)
    if size < 2 * least:
        return [0]
    loads = loads - loads.mean()
    sums, squares = (np.append(0.0, np.cumsum(v)) for v in (loads, loads**2))

    def spread(start: int, end: np.ndarray | int) -> np.ndarray:
        total = sums[end] - sums[start]
        return np.maximum(0, squares[end] - squares[start] - total**2 / (end - start))

    whole = float(spread(0, size))
    step, same = penalty * whole, 1e-10 * whole
    cost, segments, following = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.full(size + 1, size)
    ends = costly = np.zeros(0, int)
    for start in range(size - least, -1, -1):
        cost[start], segments[start] = spread(start, size), 1
        if start + least <= size - least:
            if start % least == 0:
                ends = ends[~np.isin(ends, costly)]
            ends = np.append(start + least, ends)
            through = spread(start, ends) + cost[ends]
            lowest = min(cost[start], float(through.min()) + step)
            near = np.flatnonzero(through + step <= lowest + same)
            if len(near) and (cost[start] > lowest + same):
                chosen = ends[near[np.argmin(segments[ends[near]])]]
                cost[start], segments[start], following[start] = lowest, segments[chosen] + 1, chosen
            # This point can only end a segment that begins `least` samples before it, so they go then.
            if start % least == 0:
                costly = ends[through > cost[start] + same]
    starts = [0]
    while following[starts[-1]] < size:
        starts.append(int(following[starts[-1]]))
    return starts


def load_change_points(series: DataFrame, least: int = 60, penalty: float = 0.05) -> DataFrame:
    """(series_id, start_tick, end_tick, sample_count, level): the lasting levels of each monitored load series.

    Rows without a finite load are left out, copies count once, and missing ticks are
    skipped.  See `best_cut`.  A series is bounded by the clock and cut in one task.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("tick", ignore_index=True)
        starts = best_cut(rows.cpu_load.to_numpy(), least, penalty)
        ends = [*starts[1:], len(rows)]
        return pd.DataFrame(
            {
                "series_id": rows.series_id[0],
                "start_tick": rows.tick[starts].to_numpy(),
                "end_tick": rows.tick[[e - 1 for e in ends]].to_numpy(),
                "sample_count": [e - s for s, e in zip(starts, ends, strict=True)],
                "level": [rows.cpu_load[s:e].mean() for s, e in zip(starts, ends, strict=True)],
            }
        )

    usable = series.select("series_id", "tick", "cpu_load").where(is_finite(F.col("cpu_load"))).distinct()
    return usable.groupBy("series_id").applyInPandas(cut, "series_id string, start_tick bigint, end_tick bigint, sample_count bigint, level double")
