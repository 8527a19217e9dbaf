"""Lasting levels against every cut tried, and patterns in small traces worked out by hand."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import trace_from_csv
from tickwise.operators.levels import best_cut, load_change_points


def every_cut(loads, least, penalty):
    """The cheapest cut of all, by trying each one in whole numbers."""

    def spread(values):
        # Times a number that all segment lengths divide, so that it stays whole.
        return (sum(v * v for v in values) * len(values) - sum(values) ** 2) * (27720 // len(values))

    size, tried = len(loads), []
    for count in range(size // least):
        for inner in combinations(range(least, size - least + 1), count):
            bounds = [0, *inner, size]
            if all(b - a >= least for a, b in zip(bounds, bounds[1:])):
                parts = [loads[a:b] for a, b in zip(bounds, bounds[1:])]
                tried.append((100 * sum(map(spread, parts)) + penalty * count * spread(loads), count, inner))
    return [0, *min(tried)[2]]


def test_cheapest_cut():
    rng = random.Random(5)
    for _ in range(300):
        size, most = rng.randint(4, 12), rng.choice([1, 3, 9])
        loads = [rng.randint(0, most) for _ in range(size)]
        for least in (2, 3):
            if size >= 2 * least:
                assert best_cut(np.array(loads, float), least, 0.05) == every_cut(loads, least, 5), loads


def test_levels_of_long_series():
    rng = np.random.default_rng(1)
    loads = np.repeat([100.0, 400.0, 250.0, 900.0], [3000, 70, 2000, 500]) + rng.normal(0, 5, 5570)
    loads[1000] = 5000.0
    assert best_cut(loads, 60, 0.02)[-1] == 5070 and best_cut(np.ones(500)) == [0] and best_cut(np.arange(119.0)) == [0]


def test_series_rows(spark):
    rows = [("a", t, 1.0 if t < 100 else 9.0) for t in range(200) if t != 50]
    rows += [("a", 3, 1.0), ("a", 50, None), ("a", 300, float("nan")), ("b", 7, 2.5), ("c", 1, None)]
    found = load_change_points(spark.createDataFrame(rows, "series_id STRING, tick BIGINT, cpu_load DOUBLE"))
    assert sorted(map(tuple, found.collect())) == [("a", 0, 99, 99, 1.0), ("a", 100, 199, 100, 9.0), ("b", 7, 7, 1, 2.5)]


def trace(spark, rows):
    """Runs made up for the test: (instance, task, job, status, start, end, machine, cpu)."""
    return trace_from_csv(spark, "\n".join(",".join(map(str, [*r[:7], r[7], r[7], 1, 1])) for r in rows))
