"""Column expressions used across the jobs.

They are ordinary Catalyst expressions, so they run inside whole-stage code
generation and can be pushed towards the scan; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
INT_MIN = -2_147_483_648
INT_MAX = 2_147_483_647
# Resolution of the uniform draw used for repeatable splits.
DRAW_RESOLUTION = 1 << 30


def exact_type(value: str, column: str = "event_type") -> Column:
    """True when the event type equals ``value`` exactly (case and spaces count; null never matches)."""
    return F.col(column) == F.lit(value)


def utc_day(column: str | Column = "event_time") -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone; null stays null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_from_text(column: str | Column) -> Column:
    """The day of a timestamp kept as text ('2019-10-01 10:00:00 UTC'): the part before the
    first space, as a date (null when it is not a date)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.try_to_date(F.substring_index(c, " ", 1), "yyyy-MM-dd")


def utc_instant(year: int, month: int, day: int = 1) -> Column:
    """A timestamp literal for midnight UTC of the given date."""
    return F.lit(datetime(year, month, day, tzinfo=timezone.utc))


def split_draw(columns: Sequence[str], seed: int) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the given columns.

    It is a hash of the row's values, so the same row always lands on the same side,
    however the data is partitioned or how often the job is rerun.
    """
    hashed = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.pmod(hashed, F.lit(DRAW_RESOLUTION)) / F.lit(float(DRAW_RESOLUTION))


def narrow_to_int(column: str | Column, name: str) -> Column:
    """Narrow a 64-bit id to 32 bits, failing the job on a value outside the int range.

    The explicit check fails the same way whether or not ANSI mode is on; values are
    never wrapped.  Null stays null.
    """
    c = F.col(column) if isinstance(column, str) else column
    fits = c.isNull() | c.between(F.lit(INT_MIN), F.lit(INT_MAX))
    return F.when(fits, c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} does not fit 32 bits: "), c.cast("string")))
    ).cast("int")
