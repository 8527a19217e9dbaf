"""Text formats of the written reports."""

from pyspark.sql import Column


def double_text(value: Column) -> Column:
    """A double printed as the JVM prints it.

    The shortest decimal that reads back to the value, plain with at least one
    digit after the point when 0.001 <= |x| < 10^7 (100.0, 91204.25), otherwise
    in d.ddd...E<exponent> form (1.0E7, 1.0E-4).  Spark's cast of a double to a
    string uses exactly this rule.
    """
    return value.cast("string")
