"""Exact decimal measures. Each play is rounded once, so totals are consistent across groupings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, nullif

TOTAL_TYPE = "decimal(20,2)"


def minutes_played(ms_column: str) -> Column:
    """Convert non-negative milliseconds to minutes, rounded half up to two decimal places.

    A precision of 8 fits the result for any int input and lets Spark sum the values as unscaled longs.
    """
    hundredths = f"CAST((`{ms_column}` + 300L) DIV 600 AS decimal(8,0))"
    return expr(f"CAST({hundredths} * 0.01 AS decimal(8,2))")


def total_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with zero."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum a group's amounts as `TOTAL_TYPE`, returning zero if all are null."""
    return total_or_zero(F.sum(amount))


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return a non-negative ratio as a percentage, rounded half up to one decimal place.

    The result is null if the denominator is zero. Integer division avoids the double rounding of decimal division.
    """
    tenths = call_function(
        "div", numerator * 2000 + denominator, nullif(denominator * 2, lit(0))
    )
    return (tenths.cast("decimal(5,0)") / 10).cast("decimal(4,1)")
