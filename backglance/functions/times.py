"""Arithmetic on timestamps without zone.

``unix_timestamp``, ``timestampdiff``, ``date_trunc`` and ``lit(datetime)`` pass through a time zone and move instants
that fall into a daylight-saving gap. These expressions never do: every day has 86,400 seconds.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from backglance.functions.columns import as_column

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# The least distance between two different timestamps.
ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(moment: datetime) -> Column:
    """A literal timestamp without zone."""
    return F.expr(f"timestamp_ntz'{moment.isoformat(sep=' ')}'")


def interval_literal(length: timedelta) -> Column:
    """A literal interval."""
    return F.expr(f"interval '{length.total_seconds():.6f}' second")


def start_of_day(time: Column | str) -> Column:
    return F.to_timestamp_ntz(F.to_date(time))


def epoch_days(time: Column | str) -> Column:
    """Whole days since 1970-01-01."""
    return F.unix_date(F.to_date(time))


def date_from_epoch_days(number: int) -> date:
    """The date with a ``day_number``, or the nearest in the years 1 to 9999."""
    return date.fromordinal(
        min(max(EPOCH.toordinal() + number, 1), date.max.toordinal())
    )


def month_number(time: Column | str) -> Column:
    """Whole calendar months since the start of year 0."""
    day = F.to_date(time)
    return F.year(day) * 12 + F.month(day) - 1


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from one time to the other."""
    return (as_column(later) - as_column(earlier)).cast("bigint")


def epoch_seconds(time: Column | str) -> Column:
    return seconds_between(timestamp_literal(EPOCH), time)


def epoch_micros(time: Column | str) -> Column:
    # Casting an interval yields whole seconds, so the time of day is scaled first.
    micros_of_day = ((as_column(time) - start_of_day(time)) * MICROS_PER_SECOND).cast(
        "bigint"
    )
    return epoch_days(time) * MICROS_PER_DAY + micros_of_day


def format_timestamp(time: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``. A valid time has only this spelling, so jobs need not shuffle the raw text."""
    return as_column(time).cast("string")


def format_month(time: Column | str) -> Column:
    """``yyyy-MM``."""
    return F.substring(F.to_date(time).cast("string"), 1, 7)


def time_range_conditions(time: Column | str, cuts: Sequence[datetime]) -> list[Column]:
    """Conditions that divide all time at the ascending cuts; a cut belongs to the range that it starts."""
    time = as_column(time)
    starts = [F.lit(True), *(time >= timestamp_literal(cut) for cut in cuts)]
    ends = [*(time < timestamp_literal(cut) for cut in cuts), F.lit(True)]
    return [start & end for start, end in zip(starts, ends, strict=True)]
