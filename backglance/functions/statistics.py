"""Summary statistics over facts that support partial aggregation and merging.

Aggregates are defined in terms of these statistics, so the same definition works for low-volume entities, skewed
entities whose facts span many tasks, and streams that deliver facts over many micro-batches.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from backglance.functions.columns import named_struct
from backglance.functions.times import MICROS_PER_DAY, epoch_micros

# A power of two, so that splitting a value into a multiple of it and a remainder is exact.
LEVEL_STEP = 2.0**20
# Over this many half-lives, weights use half of a double's exponent range, leaving the other half for the values.
MAX_HALF_LIVES = 500


@dataclass(frozen=True)
class Statistic(ABC):
    """Base class for summary statistics.

    ``of`` is a fact column (``value``, ``value_num``, ``fact_time``) or a SQL expression over those columns.
    Facts for which it is null are skipped.
    """

    of: str

    def reading(self) -> Column:
        """Return the per-fact input expression. It is evaluated before the shuffle to avoid shuffling unused data."""
        return F.expr(self.of)

    @property
    def reading_key(self) -> Hashable:
        """Key for deduplicating input expressions shared by several statistics."""
        return type(self).reading, self.of

    @property
    def most_days(self) -> float:
        """Maximum supported window length in days."""
        return float("inf")

    @abstractmethod
    def summarise(self, value: Column) -> Column:
        """Return an expression that aggregates input values into a summary."""

    def summarise_near(self, value: Column, ref_micros: Column) -> Column:
        """Like ``summarise``, with a reference epoch time that is constant per group and close to its facts."""
        return self.summarise(value)


class Mergeable(Statistic):
    """A statistic whose summaries of disjoint sets of facts combine into the summary of their union."""

    has_origin: ClassVar[bool] = False

    @abstractmethod
    def merge(self, summary: Column, window: WindowSpec | None = None) -> Column:
        """Return an aggregate expression that merges partial summaries, evaluated over ``window`` if given."""


class _SelfMerging(Mergeable):
    """A statistic that uses the same function for partial aggregation and merging."""

    fold: ClassVar[Callable[[Column], Column]]

    def summarise(self, value: Column) -> Column:
        return self.fold(value)

    def merge(self, summary: Column, window: WindowSpec | None = None) -> Column:
        return _apply_window(self.fold(summary), window)


class Sum(_SelfMerging):
    fold = staticmethod(F.sum)


class Min(_SelfMerging):
    fold = staticmethod(F.min)


class Max(_SelfMerging):
    fold = staticmethod(F.max)


class Count(Mergeable):
    def reading(self) -> Column:
        return F.when(F.isnotnull(super().reading()), True)

    def summarise(self, value: Column) -> Column:
        return F.count(value)

    def merge(self, summary: Column, window: WindowSpec | None = None) -> Column:
        return _apply_window(F.sum(summary), window)


class TimestampedStatistic(_SelfMerging):
    """Aggregates each value together with its ``fact_time``, which is already included in the shuffle."""

    pick: ClassVar[Callable[[Column, Column], Column]]

    def summarise(self, value: Column) -> Column:
        return super().summarise(
            F.when(
                value.isNotNull(), named_struct(time=F.col("fact_time"), value=value)
            )
        )

    def summarise_by_place(self, value: Column, position: Column) -> Column:
        """Like ``summarise``, using each fact's ``position`` in (time, value) order. Requires non-null timestamps."""
        has_value = value.isNotNull()
        time = self.fold(F.when(has_value, F.col("fact_time")))
        return F.when(
            time.isNotNull(),
            named_struct(
                time=time, value=self.pick(value, F.when(has_value, position))
            ),
        )


class Earliest(TimestampedStatistic):
    """The ``time`` and ``value`` of the earliest fact, with ties broken by the smallest value."""

    fold = staticmethod(F.min)
    pick = staticmethod(F.min_by)


class Latest(TimestampedStatistic):
    """The ``time`` and ``value`` of the latest fact, with ties broken by the largest value."""

    fold = staticmethod(F.max)
    pick = staticmethod(F.max_by)


class PowerSums(Mergeable):
    """Sums of powers of deviations from an ``origin``, which always lies within the range of the input values.

    Sums centered on zero would lose all precision for large values with small variance. Before merging, each
    summary is given a ``shared_origin`` field, on which ``merge`` recenters its sums.
    """

    has_origin = True

    def merge(self, summary: Column, window: WindowSpec | None = None) -> Column:
        sums = {
            name: _apply_window(F.sum(term), window)
            for name, term in self._moved(summary).items()
        }
        return named_struct(
            origin=_apply_window(F.max(summary.shared_origin), window), **sums
        )

    @abstractmethod
    def _moved(self, summary: Column) -> dict[str, Column]:
        """Return the summary's sums recentered on its ``shared_origin``."""


class VarianceMoments(PowerSums):
    """The count ``n`` and the sums ``s1`` and ``s2`` of first and second powers."""

    def summarise(self, value: Column) -> Column:
        return named_struct(**self._around_mean(value))

    def _around_mean(self, x: Column) -> dict[str, Column]:
        return {
            "origin": F.avg(x),
            "n": F.count(x),
            "s1": F.lit(0.0),
            "s2": F.var_pop(x) * F.count(x),
        }

    def _moved(self, summary: Column) -> dict[str, Column]:
        n = summary.n
        s1 = summary.s1
        shift = summary.origin - summary.shared_origin
        return {
            "n": n,
            "s1": s1 + shift * n,
            "s2": summary.s2 + shift * (2 * s1 + shift * n),
        }

    @staticmethod
    def squares(summary: Column) -> Column:
        """Return the sum of squared deviations from the mean."""
        s1 = summary.s1
        return F.abs(summary.s2 - s1 * F.try_divide(s1, summary.n))


class SkewMoments(VarianceMoments):
    """Extends ``VarianceMoments`` with the sum ``s3`` of third powers."""

    def _around_mean(self, x: Column) -> dict[str, Column]:
        s3 = F.zeroifnull(F.skewness(x)) * F.pow(F.var_pop(x), 1.5) * F.count(x)
        return super()._around_mean(x) | {"s3": s3}

    def _moved(self, summary: Column) -> dict[str, Column]:
        shift = summary.origin - summary.shared_origin
        s3 = summary.s3 + shift * (
            3 * summary.s2 + shift * (3 * summary.s1 + shift * summary.n)
        )
        return super()._moved(summary) | {"s3": s3}

    @staticmethod
    def cubes(summary: Column) -> Column:
        """Return the sum of cubed deviations from the mean."""
        offset = F.try_divide(summary.s1, summary.n)
        return summary.s3 - offset * (3 * summary.s2 - 2 * summary.s1 * offset)


class Trend(PowerSums):
    """Sufficient statistics for a least-squares regression of value (y) on fact time in microseconds (x).

    Spark's online covariance loses precision on large inputs. Times are therefore offset from a nearby reference
    time, and values are split into a coarse level, which rarely changes, and a small remainder.
    """

    def reading(self) -> Column:
        value = super().reading()
        return F.when(
            value.isNotNull(), named_struct(x=epoch_micros("fact_time"), y=value)
        )

    def summarise(self, value: Column) -> Column:
        return self.summarise_near(value, F.lit(0))

    def summarise_near(self, value: Column, ref_micros: Column) -> Column:
        x = (value.x - ref_micros).cast("double")
        y = value.y
        n = F.count(y)
        mean_x = F.avg(x) - F.min(x)
        level = F.rint(y / LEVEL_STEP) * LEVEL_STEP
        return named_struct(
            origin=F.when(n > 0, named_struct(x=F.min(value.x), y=F.avg(y))),
            n=n,
            sx=n * mean_x,
            sy=F.lit(0.0),
            sxx=n * (F.var_pop(x) + mean_x * mean_x),
            sxy=n * (F.covar_pop(x, level) + F.covar_pop(x, y - level)),
        )

    def _moved(self, summary: Column) -> dict[str, Column]:
        n, sx, sy = summary.n, summary.sx, summary.sy
        # Cast to double: two years in microseconds times 150,000 values would overflow a 64-bit integer.
        dx, dy = (
            (summary.origin[axis] - summary.shared_origin[axis]).cast("double")
            for axis in "xy"
        )
        return {
            "n": n,
            "sx": sx + dx * n,
            "sy": sy + dy * n,
            "sxx": summary.sxx + dx * (2 * sx + dx * n),
            "sxy": summary.sxy + dx * sy + dy * (sx + dx * n),
        }

    @staticmethod
    def per_day(summary: Column) -> Column:
        """Return the regression slope in units per day."""
        mean_x = F.try_divide(summary.sx, summary.n)
        return (
            F.try_divide(
                summary.sxy - summary.sy * mean_x, summary.sxx - summary.sx * mean_x
            )
            * MICROS_PER_DAY
        )


@dataclass(frozen=True)
class DecayedSum(PowerSums):
    """Exponentially decayed ``total`` as of the time ``origin``. Weights halve every ``half_life_days``."""

    half_life_days: float

    def reading(self) -> Column:
        return named_struct(time=epoch_micros("fact_time"), number=super().reading())

    def summarise(self, value: Column) -> Column:
        raise TypeError(
            "faded sums need a nearby time, so they exist only over look-back windows"
        )

    def summarise_near(self, value: Column, ref_micros: Column) -> Column:
        return named_struct(
            origin=F.max(ref_micros),
            total=F.sum(value.number * self._weight(ref_micros - value.time)),
        )

    def _moved(self, summary: Column) -> dict[str, Column]:
        return {"total": self.total_at(summary, summary.shared_origin)}

    def total_at(self, summary: Column, micros: Column) -> Column:
        return summary.total * self._weight(micros - summary.origin)

    @property
    def most_days(self) -> float:
        return MAX_HALF_LIVES * self.half_life_days

    def _weight(self, age_micros: Column) -> Column:
        return F.pow(0.5, age_micros / (self.half_life_days * MICROS_PER_DAY))


@dataclass(frozen=True)
class DistinctSketch(Mergeable):
    """HyperLogLog sketch with ``2 ** precision`` registers; the default has a standard error of 0.8%."""

    precision: int = 14

    def summarise(self, value: Column) -> Column:
        return F.hll_sketch_agg(value, self.precision)

    def merge(self, summary: Column, window: WindowSpec | None = None) -> Column:
        return _apply_window(F.hll_union_agg(summary, True), window)


@dataclass(frozen=True)
class QuantileSketch(Mergeable):
    """KLL sketch, exact for up to ``size`` values. Beyond that, the default has a rank error of at most about 0.3%."""

    size: int = 1000

    def summarise(self, value: Column) -> Column:
        return F.kll_sketch_agg_double(value, self.size)

    def merge(self, summary: Column, window: WindowSpec | None = None) -> Column:
        return _apply_window(F.kll_merge_agg_double(summary, self.size), window)


class PairwiseDistanceSum(Statistic):
    """Sum of pairwise absolute differences, equal to twice the co-moment of value and rank.

    This statistic is not mergeable because ranks change when sets are combined. ``summarise`` collects and sorts a
    window's values, so it is only used for low-volume entities; ``operators.window_gaps`` handles skewed ones.
    """

    def summarise(self, value: Column) -> Column:
        n, min_value = F.count(value), F.min(value)
        terms = F.transform(
            F.sort_array(F.collect_list(value)),
            lambda x, rank: (2 * rank + 1 - n) * (x - min_value),
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
