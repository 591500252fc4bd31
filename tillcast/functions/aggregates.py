"""Order-independent sums and means of measured quantities.

Floating-point addition is not associative, so a plain ``sum`` of doubles can
change in its last digits with the partitioning, the arrival order of a
stream or the engine. Quantities and prices are measured values with a fixed
smallest unit, so they are summed exactly as integer counts of millionths
(``BIGINT`` arithmetic inside whole-stage codegen) and converted back once.
Results are then identical however the rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1_000_000  # millionths of a unit
LARGEST = 1e9  # a measured value of so many units or more is an error


def micros(c: Column | str) -> Column:
    """The value as a whole number of millionths; null when it is not finite or too large to be a measured one."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(col) < F.lit(LARGEST), F.round(col * F.lit(float(SCALE))).cast("long"))


def exact_sum(c: Column | str) -> Column:
    """Sum of a measured value, exact to a millionth; null when all values are null."""
    return F.sum(micros(c)) / F.lit(float(SCALE))


def micro_sum(c: Column | str) -> Column:
    """Partial sum in millionths, to be combined by :func:`from_micros` later."""
    return F.sum(micros(c))


def from_micros(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col / F.lit(float(SCALE))


def exact_avg(c: Column | str) -> Column:
    """Mean of the usable values, summed exactly; null when there are none."""
    return exact_sum(c) / F.count(micros(c))
