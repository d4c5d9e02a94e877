"""Built-in feature aggregates and the API for defining custom ones."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from backglance.functions.statistics import (
    Count,
    DistinctSketch,
    Earliest,
    DecayedSum,
    PairwiseDistanceSum,
    Latest,
    Max,
    Min,
    QuantileSketch,
    SkewMoments,
    VarianceMoments,
    Statistic,
    Sum,
    Trend,
)
from backglance.functions.times import epoch_micros


@dataclass(frozen=True)
class Formula:
    """Computes a feature value from a window's statistics.

    ``compute`` takes one column per statistic and defaults to returning a single statistic unchanged. ``empty``
    replaces a null result, e.g. 0 for a count. Example::

        Formula([Max("value_num"), Min("value_num")], lambda greatest, least: greatest - least)
    """

    statistics: Sequence[Statistic]
    compute: Callable[..., Column] = lambda summary: summary
    empty: int | float | None = None

    def __post_init__(self):
        object.__setattr__(self, "statistics", tuple(self.statistics))

    def over_group(self) -> Column:
        """Return the formula as a single aggregate expression for a regular ``groupBy`` over facts."""
        return self.compute(
            *(statistic.summarise(statistic.reading()) for statistic in self.statistics)
        )


@dataclass(frozen=True)
class Aggregate:
    """A named aggregate. Feature kinds without a formula get the string ``"NULL"`` in the matrix."""

    name: str
    continuous: Formula | None = None
    categorical: Formula | None = None

    @classmethod
    def for_both_kinds(cls, name: str, formula: Formula) -> "Aggregate":
        return cls(name, formula, formula)


class Catalog(Mapping[str, Aggregate]):
    """Registry of aggregates that a plan can reference by name. Immutable, so jobs cannot affect each other."""

    def __init__(self, *aggregates: Aggregate):
        self._by_name = {aggregate.name: aggregate for aggregate in aggregates}

    def plus(self, *aggregates: Aggregate) -> "Catalog":
        """Return a new catalog with the given aggregates added, overriding any with the same name."""
        return Catalog(*self.values(), *aggregates)

    def __getitem__(self, name: str) -> Aggregate:
        return self._by_name[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._by_name)

    def __len__(self) -> int:
        return len(self._by_name)


VALUE_COUNT = Count("value")
NUMERIC_COUNT = Count("value_num")
NUMERIC_SUM = Sum("value_num")
NUMERIC_MIN = Min("value_num")
NUMERIC_MAX = Max("value_num")
VARIANCE_MOMENTS = VarianceMoments("value_num")
SKEW_MOMENTS = SkewMoments("value_num")
EARLIEST_TEXT = Earliest("value")
LATEST_TEXT = Latest("value")

# The columns ``changes`` and ``changed_from`` are added by ``operators.flips`` when a plan uses this statistic.
CHANGE_COUNT = Sum("changes")

_VALUE_TIME = "if(value is not null, fact_time, null)"
_NUMBER_TIME = "if(value_num is not null, fact_time, null)"
_ZERO_COUNT = Count("if(value_num = 0, 1, null)")
_NEGATIVE_COUNT = Count("if(value_num < 0, 1, null)")


def value_formula(statistic: Earliest | Latest) -> Formula:
    """Build a formula that extracts the earliest or latest value without its timestamp."""
    return Formula([statistic], lambda summary: summary.value)


def quantile(name: str, probability: float) -> Aggregate:
    """Build an aggregate that estimates the smallest value whose cumulative probability reaches ``probability``."""

    def estimate(n: Column, sketch: Column) -> Column:
        return F.when(
            n > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(probability))
        )

    return Aggregate(
        name, Formula([NUMERIC_COUNT, QuantileSketch("value_num")], estimate)
    )


def decayed(name: str, half_life_days: float, of: str = "value_num") -> Aggregate:
    """Build an aggregate that sums ``of`` with exponential decay, returning 0 for an empty window.

    Weights halve every ``half_life_days`` before the label time, so the sum barely changes when an old fact expires.
    """
    stat = DecayedSum(of, half_life_days)
    return Aggregate(
        name,
        Formula(
            [stat],
            lambda summary: stat.total_at(summary, epoch_micros("label_time")),
            0.0,
        ),
    )


def population_skew(shape: Column, least: Column, greatest: Column) -> Column:
    """Return the population skewness, or null if all values are equal.

    Constant input is detected from the min and max because rounding error can leave its moments nonzero.
    """
    skew = F.try_divide(
        F.sqrt(shape.n) * SkewMoments.cubes(shape),
        F.pow(SkewMoments.squares(shape), 1.5),
    )
    return F.when(least < greatest, skew)


def _sample_stddev(spread: Column, least: Column, greatest: Column) -> Column:
    n = spread.n
    return F.when(
        least < greatest, F.sqrt(VarianceMoments.squares(spread) / (n - 1))
    ).when(n > 1, 0.0)


def _flip_count(
    changes: Column, first_changed_from: Column, first_time: Column
) -> Column:
    """Count value changes in the window, excluding the first value's change from a value before the window."""
    return changes - F.when(first_changed_from < first_time, 1).otherwise(0)


def _gradient(
    trend: Column,
    first_time: Column,
    last_time: Column,
    least: Column,
    greatest: Column,
) -> Column:
    return F.when(
        first_time < last_time,
        F.when(least < greatest, Trend.per_day(trend)).otherwise(0.0),
    )


def _rank_slope(
    gaps: Column, spread: Column, least: Column, greatest: Column
) -> Column:
    return F.when(
        least < greatest, F.try_divide(gaps, 2 * VarianceMoments.squares(spread))
    )


def _geometric_mean(
    n: Column, greatest: Column, zeros: Column, negatives: Column, logarithms: Column
) -> Column:
    """Compute the geometric mean in log space to avoid overflow and underflow on long series."""
    return (
        F.when(n < 2, greatest)
        .when(zeros > 0, 0.0)
        .when(negatives % 2 == 1, float("nan"))
        .otherwise(F.exp(logarithms / n))
    )


def _approx_distinct_count(n: Column, sketch: Column) -> Column:
    return F.when(n > 0, F.least(n, F.hll_sketch_estimate(sketch)))


# The nine aggregates available in job configurations.
STANDARD = Catalog(
    Aggregate("min", Formula([NUMERIC_MIN])),
    Aggregate("max", Formula([NUMERIC_MAX])),
    Aggregate(
        "stddev", Formula([VARIANCE_MOMENTS, NUMERIC_MIN, NUMERIC_MAX], _sample_stddev)
    ),
    Aggregate("sum", Formula([NUMERIC_SUM])),
    Aggregate("mean", Formula([NUMERIC_SUM, NUMERIC_COUNT], F.try_divide)),
    Aggregate(
        "skew", Formula([SKEW_MOMENTS, NUMERIC_MIN, NUMERIC_MAX], population_skew)
    ),
    Aggregate.for_both_kinds("count", Formula([VALUE_COUNT], empty=0)),
    Aggregate(
        "first", value_formula(Earliest("value_num")), value_formula(EARLIEST_TEXT)
    ),
    Aggregate("last", value_formula(Latest("value_num")), value_formula(LATEST_TEXT)),
)

# All aggregates available to plans built in code.
BUILT_IN = STANDARD.plus(
    Aggregate("numbers", Formula([NUMERIC_COUNT], empty=0)),
    Aggregate.for_both_kinds(
        "num_flips",
        Formula(
            [CHANGE_COUNT, Min("changed_from"), Min(_VALUE_TIME)], _flip_count, empty=0
        ),
    ),
    Aggregate(
        "gradient",
        Formula(
            [
                Trend("value_num"),
                Min(_NUMBER_TIME),
                Max(_NUMBER_TIME),
                NUMERIC_MIN,
                NUMERIC_MAX,
            ],
            _gradient,
        ),
    ),
    Aggregate(
        "slope",
        Formula(
            [
                PairwiseDistanceSum("value_num"),
                VARIANCE_MOMENTS,
                NUMERIC_MIN,
                NUMERIC_MAX,
            ],
            _rank_slope,
        ),
    ),
    Aggregate(
        "geomean",
        Formula(
            [
                NUMERIC_COUNT,
                NUMERIC_MAX,
                _ZERO_COUNT,
                _NEGATIVE_COUNT,
                Sum("ln(abs(value_num))"),
            ],
            _geometric_mean,
        ),
    ),
    Aggregate.for_both_kinds(
        "distinct",
        Formula(
            [VALUE_COUNT, DistinctSketch("value")], _approx_distinct_count, empty=0
        ),
    ),
    quantile("p50", 0.5),
    quantile("p90", 0.9),
)


def requires_full_series(statistic: Statistic) -> bool:
    """Return True for change counts and rank statistics, where a fact's contribution depends on other facts."""
    return statistic == CHANGE_COUNT or isinstance(statistic, PairwiseDistanceSum)
