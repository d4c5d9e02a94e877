"""Lookback windows. Both bounds are exclusive: facts exactly at the window start or the label time are excluded."""

import calendar
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import MINYEAR, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from backglance.functions.columns import as_column, named_struct
from backglance.functions.times import (
    ONE_MICROSECOND,
    epoch_days,
    start_of_day,
    month_number,
)


@dataclass(frozen=True)
class Lookback(ABC):
    length: int

    def __post_init__(self):
        if self.length < 1:
            raise ValueError(f"a window needs a positive length, not {self.length}")

    @property
    @abstractmethod
    def suffix(self) -> str:
        """The column name suffix for this window."""

    @property
    @abstractmethod
    def most_days(self) -> int:
        """An upper bound on the number of days the window spans."""

    @property
    @abstractmethod
    def most_months(self) -> int:
        """An upper bound on the difference in calendar months between the window's start and end."""

    @abstractmethod
    def interval(self) -> Column:
        """Return the window length as a Spark interval."""

    def start(self, label_time: Column | str) -> Column:
        return as_column(label_time) - self.interval()

    @abstractmethod
    def first_instant(self, label_time: datetime) -> datetime:
        """Return the earliest timestamp in the window for a label time known on the driver."""

    @abstractmethod
    def period(self, time: Column | str) -> Column:
        """Return a time bucket index such that every window starts in one bucket and ends in the next."""

    @abstractmethod
    def reach(self, fact_time: Column) -> Column:
        """Return an array of ``[since, until)`` ranges of label times >= ``fact_time`` whose window starts before it."""


class Months(Lookback):
    """A lookback window measured in calendar months.

    Subtraction keeps the time of day and clamps to the month's last day: March 31 minus one month is February 28.
    """

    @property
    def suffix(self) -> str:
        return str(self.length)

    @property
    def most_days(self) -> int:
        return 31 * self.length

    @property
    def most_months(self) -> int:
        return self.length

    def interval(self) -> Column:
        return F.make_ym_interval(months=F.lit(self.length))

    def first_instant(self, label_time: datetime) -> datetime:
        year, month_index = divmod(
            label_time.year * 12 + label_time.month - 1 - self.length, 12
        )
        if year < MINYEAR:
            return datetime.min
        _, last_day = calendar.monthrange(year, month_index + 1)
        return (
            label_time.replace(
                year=year, month=month_index + 1, day=min(label_time.day, last_day)
            )
            + ONE_MICROSECOND
        )

    def period(self, time: Column | str) -> Column:
        return F.floor(month_number(time) / self.length)

    def reach(self, fact_time: Column) -> Column:
        """Return the label time ranges for a fact. Month-end clamping can produce multiple ranges.

        A fact at noon on February 28 is outside the one-month window on the afternoon of March 28, but inside it
        again on the mornings of March 29, 30 and 31.
        """
        expiry = fact_time + self.interval()
        fact_day = F.to_date(fact_time)
        expiry_day = F.to_date(expiry)
        is_clamped = F.dayofmonth(expiry_day) < F.dayofmonth(fact_day)
        until = F.when(is_clamped, start_of_day(F.date_add(expiry_day, 1))).otherwise(
            expiry
        )
        extra_days = F.when(
            fact_day == F.last_day(fact_day),
            F.datediff(F.last_day(expiry_day), expiry_day),
        ).otherwise(0)

        def build_range(day_offset: Column) -> Column:
            since = F.when(day_offset == 0, fact_time).otherwise(
                start_of_day(F.date_add(expiry_day, day_offset))
            )
            return named_struct(
                since=since, until=until + F.make_dt_interval(day_offset)
            )

        return F.transform(F.sequence(F.lit(0), extra_days), build_range)


class Days(Lookback):
    """A lookback window measured in 86,400-second days."""

    @property
    def suffix(self) -> str:
        return f"{self.length}d"

    @property
    def most_days(self) -> int:
        return self.length

    @property
    def most_months(self) -> int:
        return self.length // 28 + 1

    def interval(self) -> Column:
        return F.make_dt_interval(F.lit(self.length))

    def first_instant(self, label_time: datetime) -> datetime:
        return label_time - min(
            timedelta(days=self.length) - ONE_MICROSECOND, label_time - datetime.min
        )

    def period(self, time: Column | str) -> Column:
        return F.floor(epoch_days(time) / self.length)

    def reach(self, fact_time: Column) -> Column:
        return F.array(named_struct(since=fact_time, until=fact_time + self.interval()))


def as_lookback(window: Lookback | int | str) -> Lookback:
    """Parse a window from its column name suffix: ``6`` is six months and ``"30d"`` is thirty days."""
    if isinstance(window, Lookback):
        return window
    text = str(window)
    return Days(int(text[:-1])) if text.endswith("d") else Months(int(text))
