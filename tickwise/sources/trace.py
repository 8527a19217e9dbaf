"""Reading the instance trace.

A trace arrives either as a typed table (Parquet with the eleven trace
columns) or as headerless comma-separated text.  Text is parsed by position
with no quoting: a double quote is an ordinary character.  Every non-blank
line becomes a row; a value that cannot be used becomes NULL instead of
failing the job or dropping the row, and each analysis then applies its own
filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parse import is_blank, parse_metric, parse_time
from tickwise.schema import ID_COLUMNS, METRIC_COLUMNS, TIME_COLUMNS, TRACE_COLUMNS


def load_instances(spark: SparkSession, path: str) -> DataFrame:
    """The typed trace table at `path` (Parquet), trace columns in file order."""
    return spark.read.parquet(path).select(*TRACE_COLUMNS)


def _field(fields: Column, index: int) -> Column:
    # `get` yields NULL past the end of the array, so short lines need no special case.
    return F.get(fields, index)


def parse_line_fields(line: Column) -> list[Column]:
    """The eleven typed trace columns parsed from one raw CSV line."""
    fields = F.split(line, ",", -1)
    out = []
    for index, name in enumerate(TRACE_COLUMNS):
        raw = _field(fields, index)
        if name in ID_COLUMNS:
            value = F.coalesce(raw, F.lit(""))
        elif name == "status":
            value = F.when(raw != "", raw)
        elif name in TIME_COLUMNS:
            value = parse_time(raw)
        else:
            assert name in METRIC_COLUMNS
            value = parse_metric(raw)
        out.append(value.alias(name))
    return out


def parse_trace_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed trace rows from raw lines, one per non-blank line.

    `lines` has a string column `line`; the columns named in `keep` (the line's
    identity) are carried through in front of the trace columns.
    """
    return lines.where(~is_blank(F.col("line"))).select(*keep, *parse_line_fields(F.col("line")))


def read_trace_text(spark: SparkSession, path: str) -> DataFrame:
    """A headerless CSV trace file or folder, parsed by position into the eleven columns."""
    return parse_trace_lines(spark.read.text(path).withColumnRenamed("value", "line"), keep=())


def load_trace(spark: SparkSession, path: str) -> DataFrame:
    """A trace given as Parquet (path ending in .parquet) or as headerless CSV text."""
    if path.rstrip("/").endswith(".parquet"):
        return load_instances(spark, path)
    return read_trace_text(spark, path)
