"""Tasks that wait for others: the chain that decides how long a job takes, and the waits themselves.

A task's name gives its number and those it waits for: `R5_1_2` is task 5 after
1 and 2.  Only lower numbers count, so taking a job's tasks by number visits
every task after all it waits for.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.jobs import instances_per_task
from tickwise.operators.tasks import task_list, task_stats
from tickwise.schema import TASK_KEY

TASK_NUMBERS = re.compile(r"[A-Z]([0-9]+(?:_[0-9]+)*)")


def numbers(task_name: str) -> tuple[int | None, set[int]]:
    """A task's number and the lower ones it waits for; other names have none."""
    match = TASK_NUMBERS.fullmatch(task_name)
    if not match:
        return None, set()
    own, *before = map(int, match[1].split("_"))
    return own, {n for n in before if n < own}


def longest_chains(names: list[str], durations: list[int]) -> tuple[list[int], list[int]]:
    """For each task of one job, the longest chain that ends with it and the longest that contains it."""
    parsed = [numbers(name) for name in names]
    ordered = sorted((i for i, (own, _) in enumerate(parsed) if own is not None), key=lambda i: parsed[i][0])
    until, after = list(durations), [0] * len(names)
    ending: dict[int, int] = defaultdict(int)
    for i in ordered:
        own, before = parsed[i]
        until[i] += max((ending[n] for n in before), default=0)
        ending[own] = max(ending[own], until[i])
    following: dict[int, int] = defaultdict(int)
    for i in reversed(ordered):
        own, before = parsed[i]
        after[i] = following[own]
        for n in before:
            following[n] = max(following[n], durations[i] + after[i])
    return until, [a + b for a, b in zip(until, after, strict=True)]


def critical_path(trace: DataFrame) -> DataFrame:
    """(job_name, task_name, task_duration, path_length, job_length, slack, is_critical) of every task.

    Tasks without valid rows last 0 ticks.  One task of the last step holds the
    names and durations of a job's tasks, never its instances.
    """
    tasks = instances_per_task(trace).select(*TASK_KEY).join(task_list(trace).select(*TASK_KEY, "task_duration"), TASK_KEY, "left")
    tasks = tasks.select(*TASK_KEY, F.coalesce("task_duration", F.lit(0)).cast("bigint").alias("task_duration"))

    def chains(job: pa.Table) -> pa.Table:
        until, through = longest_chains(job["task_name"].to_pylist(), job["task_duration"].to_pylist())
        longest = max(until)
        columns = {
            "path_length": pa.array(until, pa.int64()),
            "job_length": pa.array([longest] * len(until), pa.int64()),
            "slack": pa.array([longest - length for length in through], pa.int64()),
            "is_critical": pa.array([length == longest for length in through]),
        }
        for name, values in columns.items():
            job = job.append_column(name, values)
        return job

    return tasks.groupBy("job_name").applyInArrow(
        chains,
        "job_name string, task_name string, task_duration bigint, path_length bigint, job_length bigint, slack bigint, is_critical boolean",
    )


def dependency_waits(trace: DataFrame) -> DataFrame:
    """(job_name, task_name, dependency_count, waited_for, ready_time, first_start, wait_ticks) of every task that waits for others.

    Tasks without valid rows play no part.  `waited_for` is the task that ended
    last, at `ready_time`; the lowest name on ties.  The wait is negative if the
    task started before that.  Tasks of one number are summed up before the join,
    so that it has a row for each number that a name lists, however many share it.
    """
    # Numbers are compared as text, by length first, since they can have any number of digits.
    text = F.regexp_extract("task_name", rf"\A{TASK_NUMBERS.pattern}\z", 1)
    digits = F.transform(F.split(text, "_"), lambda n: F.regexp_replace(n, "^0+(?=[0-9])", ""))
    parsed = F.transform(digits, lambda n: F.struct(F.length(n).alias("size"), n.alias("digits")))
    tasks = task_stats(trace).where(text != "").select(*TASK_KEY, "first_start", "last_end", parsed.alias("numbers"))
    last = F.min(F.struct((-F.col("last_end")).alias("before_zero"), F.col("task_name").alias("name")))
    ended = tasks.groupBy("job_name", F.col("numbers")[0].alias("number")).agg(F.count("*").alias("n"), last.alias("last"))
    lower = F.array_distinct(F.filter("numbers", lambda n: n < F.col("numbers")[0]))
    return (
        tasks.select(*TASK_KEY, "first_start", F.explode(lower).alias("number"))
        .join(ended, ["job_name", "number"])
        .groupBy(*TASK_KEY, "first_start")
        .agg(F.sum("n").alias("dependency_count"), F.min("last").alias("last"))
        .select(
            *TASK_KEY,
            "dependency_count",
            F.col("last.name").alias("waited_for"),
            (-F.col("last.before_zero")).alias("ready_time"),
            "first_start",
            (F.col("first_start") + F.col("last.before_zero")).alias("wait_ticks"),
        )
    )
