"""Turning raw model output into sellable whole units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def to_units(raw: Column | str) -> Column:
    """Round half to even, floor at zero and make a BIGINT; null when not finite.

    ``bround`` is used rather than ``round`` because ``round`` takes 2.5 to 3.
    The clip uses ``when`` because ``greatest`` would turn a null into 0.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    rounded = F.bround(c, 0)
    clipped = F.when(rounded < 0, F.lit(0.0)).otherwise(rounded)
    return F.when(is_finite(c), clipped.try_cast("long")).cast("long")
