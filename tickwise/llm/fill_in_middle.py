"""Texts rearranged for fill-in-the-middle training.

A text is cut in two places into prefix, middle and suffix, and the middle moves
to the end, behind markers.  The cuts fall between units: a word with the white
space before it, or white space at the end.

Their places are found in a skip list over the units.  The nodes of its express
lanes carry how many units and how many code points they span, so a search goes
down from the top lane, adding widths, and reaches any unit in few steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nodes of a lane that one node of the lane above spans.
SPAN = 16


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit of a text."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64)
    blank = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.diff(ends, prepend=0, append=len(points))


class SkipList:
    """The units of a text in order; each lane holds its nodes' widths in units and in code points."""

    def __init__(self, widths: np.ndarray) -> None:
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(widths) > SPAN:
            units, widths = (np.add.reduceat(lane, np.arange(0, len(lane), SPAN)) for lane in self.lanes[-1])
            self.lanes.append((units, widths))

    def offset(self, rank: int) -> int:
        """Code points before the unit with `rank` others before it; of the whole text if there is none."""
        node = passed = points = 0
        for units, widths in reversed(self.lanes):
            node *= SPAN
            while node < len(units) and passed + units[node] <= rank:
                passed += int(units[node])
                points += int(widths[node])
                node += 1
        return points


@F.arrow_udf(StructType().add("n", LongType()).add("before", IntegerType()).add("until", IntegerType()))
def cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each text, and the code points before its middle and until the middle's end, by two random numbers."""
    rows = []
    for text, one, two in zip(texts, first.to_pylist(), second.to_pylist(), strict=True):
        widths = unit_widths(text.as_py())
        units, count = SkipList(widths), len(widths)
        before, until = sorted((one % (count + 1), two % (count + 1)))
        rows.append((count, units.offset(before), units.offset(until)))
    n, before, until = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(before, pa.int32()), pa.array(until, pa.int32())], ["n", "before", "until"])


def rearrange(
    documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """About `percent` of all texts with the middle moved to the end, `suffix_first` percent of these with the suffix first.

    Returns one row per input row: the id, `n` (units), `form`, `prefix_chars`,
    `middle_chars` (code points, null for plain texts) and `output`.  Form is
    `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or `plain`, the
    text as it is; texts that are empty or hold a marker are always plain.  All
    choices follow from the seed and the id alone.  A null text is empty, a null
    id counts as an empty string.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    drawn = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), *(d.alias(f"h{i}") for i, d in enumerate(draws, 1))
    ).select("*", cuts("text", "h1", "h2").alias("cut"))
    text, before, until = F.col("text"), F.col("cut.before"), F.col("cut.until")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (F.col("h3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    prefix, middle = text.substr(F.lit(1), before), text.substr(before + 1, until - before)
    prefix, suffix = F.concat(F.lit(PREFIX), prefix), F.concat(F.lit(SUFFIX), text.substr(until + 1, F.char_length(text)))
    middle = F.concat(F.lit(MIDDLE), middle)
    moved = F.col("form") != "plain"
    return drawn.withColumn("form", form).select(
        F.col("id").alias(id_column),
        F.col("cut.n").alias("n"),
        "form",
        F.when(moved, before).cast("bigint").alias("prefix_chars"),
        F.when(moved, until - before).cast("bigint").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that `rearrange` made `output` of."""
    front, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(second: str) -> tuple[Column, Column]:
        head = F.substring_index(front, second, 1)
        return head.substr(F.lit(4), F.char_length(head)), F.substring_index(front, second, -1)

    (prefix, suffix), (late_suffix, late_prefix) = parts(SUFFIX), parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output)
