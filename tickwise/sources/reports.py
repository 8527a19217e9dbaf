"""Writing reports as folders of text part files, one report line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row into a new folder; fail if `path` already exists.

    Row order is kept across part files, so a report sorted before writing reads
    back in that order.
    """
    lines.select(column).write.mode("errorifexists").text(path)
