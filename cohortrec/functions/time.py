"""Time helpers that keep filters as plain ranges, so they reach the Parquet scan."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_start(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=timezone.utc)


def since_year(ts: Column, year: int) -> Column:
    """ts at or after January 1 of ``year``, UTC."""
    return ts >= F.lit(year_start(year))


def within_year(ts: Column, year: int) -> Column:
    """ts inside calendar ``year``, UTC, start inclusive and end exclusive."""
    return (ts >= F.lit(year_start(year))) & (ts < F.lit(year_start(year + 1)))


def epoch_seconds(ts: Column) -> Column:
    """Whole Unix seconds, rounded down, computed in integers."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def utc_day(ts: Column) -> Column:
    """The UTC date of ``ts``, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def time_decay(epoch: Column, rate: float) -> Column:
    """exp(-rate * t) on absolute epoch seconds."""
    return F.exp(F.lit(-rate) * epoch)


def age_decay(epoch: Column, as_of_epoch: int, rate: float) -> Column:
    """exp(-rate * age) where age is clamped at 0 for events after the reference time."""
    age = F.greatest(F.lit(as_of_epoch) - epoch, F.lit(0))
    return F.exp(F.lit(-rate) * age)
