"""Time arithmetic on timestamps as integer epoch units.

Windows are half-open ``[start, start + length)`` with ``start`` a multiple
of the slide since the epoch; working on integer micro- and milliseconds
keeps the bucketing exact and inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds, truncating sub-millisecond precision."""
    return F.unix_millis(ts)


def floor_div(value: Column, divisor: int) -> Column:
    """Floor division for bigint columns, correct for negative values too."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_micros(micros)
