"""Rounding functions for display values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values this close to a rounding tie are treated as ties, since their last digits depend on summation order.
_TIE_TOLERANCE = 1e-9


def one_decimal(figure: Column | str) -> Column:
    """Round to one decimal place, ties away from zero, with the same result regardless of input partitioning."""
    column = F.col(figure) if isinstance(figure, str) else figure
    return F.round(column + F.signum(column) * _TIE_TOLERANCE, 1)


def nearest_tenth(value: Column | str) -> Column:
    """Round the exact binary value to one decimal place, ties to even: 0.25 gives 0.2, and 0.35 gives 0.3.

    ``bround`` uses the decimal representation, so it treats 0.35 as a tie although the stored value is slightly less.
    """
    column = F.col(value) if isinstance(value, str) else value
    scaled = column * 10
    # Multiplying by 8 and by 2 is exact, which recovers the rounding error from multiplying by 10.
    error = (column * 8 - scaled) + column * 2
    is_false_tie = (F.abs(scaled - F.rint(scaled)) == 0.5) & (error != 0)
    return (
        F.when(is_false_tie, scaled + F.signum(error) / 2).otherwise(F.rint(scaled))
        / 10
    )
