"""Exact decimal arithmetic for CPU sums.

Loads are sums of many CPU values.  Summed as doubles they depend on the order
of addition, so two equal loads may compare unequal and a plateau may look like
a rise.  Each value is therefore taken to six decimal places and summed as a
decimal; the result is returned as a double only at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Six decimal places, and as many digits before them as a decimal can have.
EXACT_TYPE = "decimal(38,6)"


def exact(value: Column) -> Column:
    """The value rounded half-up to six decimals, as a decimal; NULL stays NULL.

    A value too large for the type stops the query: leaving it out of a sum
    would give a wrong load.
    """
    fitted = value.try_cast(EXACT_TYPE)
    too_large = F.raise_error(F.concat(F.lit("value does not fit an exact sum: "), value.cast("string")))
    return F.when(fitted.isNull() & value.isNotNull(), too_large.cast(EXACT_TYPE)).otherwise(fitted)


def exact_to_double(value: Column) -> Column:
    return value.cast("double")
