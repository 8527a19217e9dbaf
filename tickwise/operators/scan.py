"""Ordered scans (running sums and maxima, previous and next row) that stay parallel.

A window ordered by tick with no partition key runs in a single task.  Here the
series is cut into buckets of `width` consecutive ticks (per key, when there is
one).  Each bucket is scanned locally in parallel; the bucket totals, a table
with one row per bucket, are scanned in order to give each bucket its carry-in
(the totals of all earlier buckets), which is joined back by bucket.  This is
the classic two-level prefix scan (Blelloch, 1990).

The big side is partitioned by (key, bucket) once, for the local window; the
bucket totals are aggregated from the same partitions without a shuffle.  The
carry table has one row per non-empty bucket, so adaptive execution broadcasts
it back when it is small and joins it by bucket otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

#: Default bucket width in ticks; a day of one-second ticks gives 43 buckets.
DEFAULT_WIDTH = 2048


def bucket_of(order: str, width: int) -> Column:
    """floor(order / width) in 64-bit integer arithmetic (negative values included).

    The result is declared non-null: a nullable join key would make the optimizer
    add a not-null filter below one side's shuffle, and the two sides of a scan
    could then no longer share that shuffle.
    """
    w = int(width)
    return F.coalesce(F.expr(f"(`{order}` - pmod(`{order}`, {w}L)) div {w}L"), F.lit(0).cast("bigint"))


def small_tasks(df: DataFrame) -> int:
    """A number of partitions for rows that become many more within their task.

    Adaptive execution joins partitions by the size of what goes in, but leaves a
    number that was asked for as it is.
    """
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Mapping[str, str] | None = None,
    maxes: Mapping[str, str] | None = None,
    previous: Sequence[str] = (),
    next_order: str | None = None,
    exclusive: bool = False,
    width: int | None = DEFAULT_WIDTH,
) -> DataFrame:
    """Add running aggregates along `order` within each group of `keys`.

    sums:       {output: input} running sum of input (0 before the first row)
    maxes:      {output: input} running maximum (NULL before the first row)
    previous:   input columns whose value on the previous row is added as `prev_<name>`
    next_order: output name for the value of `order` on the next row (NULL on the last)
    exclusive:  running aggregates cover rows strictly before the current one

    `order` must be unique within a key.  The result keeps all columns of `df`
    plus the bucket column `_bucket`, which a later scan of the same series reuses.

    width=None scans each key's series in one window partition, with no buckets.
    That suits keyed series whose length is bounded by the clock rather than by
    the row count (a machine's load changes at most twice per tick it sees).
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    keys = list(keys)
    if width is None:
        if not keys:
            raise ValueError("a series without keys must be scanned in buckets")
        return _direct_scan(df, keys, order, sums, maxes, previous, next_order, exclusive)
    if BUCKET not in df.columns:
        df = df.withColumn(BUCKET, bucket_of(order, width))
    part = [*keys, BUCKET]

    local_w = _window(part, order)
    frame = local_w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    local_cols = [F.sum(src).over(frame).alias(f"_ls_{out}") for out, src in sums.items()]
    local_cols += [F.max(src).over(frame).alias(f"_lm_{out}") for out, src in maxes.items()]
    local_cols += [F.lag(c).over(local_w).alias(f"_lp_{c}") for c in previous]
    if previous:
        local_cols.append(F.lag(F.lit(True)).over(local_w).alias("_lp_has"))
    if next_order:
        local_cols.append(F.lead(order).over(local_w).alias("_ln"))
    local = df.select("*", *local_cols)

    # Bucket totals are read off each bucket's last scanned row.  Referring to
    # the window's output keeps the local scan in this branch, so the totals
    # reuse its (key, bucket) shuffle instead of shuffling the input again.
    last = F.col(order)
    total_aggs = []
    for out, src in sums.items():
        running = F.coalesce(F.col(f"_ls_{out}"), F.lit(0))
        if exclusive:
            running = running + F.coalesce(F.col(src), F.lit(0))
        total_aggs.append(F.max_by(running, last).alias(f"_ts_{out}"))
    for out, src in maxes.items():
        running = F.col(f"_lm_{out}")
        if exclusive:
            running = F.greatest(running, F.col(src))
        total_aggs.append(F.max_by(running, last).alias(f"_tm_{out}"))
    if previous:
        total_aggs.append(F.max_by(F.struct(*previous), last).alias("_tlast"))
    total_aggs.append(F.min(order).alias("_tfirst"))
    totals = local.groupBy(*part).agg(*total_aggs)

    bucket_w = _window(keys, BUCKET)
    before = bucket_w.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum(f"_ts_{out}").over(before).alias(f"_cs_{out}") for out in sums]
    carry_cols += [F.max(f"_tm_{out}").over(before).alias(f"_cm_{out}") for out in maxes]
    if previous:
        carry_cols.append(F.lag("_tlast").over(bucket_w).alias("_cprev"))
    if next_order:
        carry_cols.append(F.lead("_tfirst").over(bucket_w).alias("_cn"))
    carry = totals.select(*part, *carry_cols)

    joined = local.join(carry, part)
    outs = []
    for out in sums:
        zero = F.lit(0)
        outs.append(
            (F.coalesce(F.col(f"_cs_{out}"), zero) + F.coalesce(F.col(f"_ls_{out}"), zero)).alias(out)
        )
    for out in maxes:
        outs.append(F.greatest(F.col(f"_cm_{out}"), F.col(f"_lm_{out}")).alias(out))
    # The first row of a bucket takes its previous row from the last row of the
    # nearest earlier non-empty bucket; every other row finds it locally.
    is_first = F.col("_lp_has").isNull()
    for c in previous:
        outs.append(F.when(is_first, F.col(f"_cprev.{c}")).otherwise(F.col(f"_lp_{c}")).alias(f"prev_{c}"))
    if next_order:
        outs.append(F.coalesce(F.col("_ln"), F.col("_cn")).alias(next_order))
    return joined.select(*df.columns, *outs)


def _direct_scan(df, keys, order, sums, maxes, previous, next_order, exclusive) -> DataFrame:
    w = _window(keys, order)
    frame = w.rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    cols = [F.coalesce(F.sum(src).over(frame), F.lit(0)).alias(out) for out, src in sums.items()]
    cols += [F.max(src).over(frame).alias(out) for out, src in maxes.items()]
    cols += [F.lag(c).over(w).alias(f"prev_{c}") for c in previous]
    if next_order:
        cols.append(F.lead(order).over(w).alias(next_order))
    return df.select("*", *cols)
