"""Forecasts each entity's monthly total from its preceding months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import block_filter_pushdown, is_finite
from backglance.functions.times import month_number
from backglance.models.inputs import signed_log, weighted_sum
from backglance.models.moments import Moments
from backglance.operators.matrix import as_array
from backglance.sources.storage import checkpoint

ACTIVE_MONTHS = 6
HISTORY_MONTHS = 12
PENALTY = 0.01

RECENT_LEVELS = [f"level_{lag}" for lag in range(1, ACTIVE_MONTHS + 1)]
INPUT_COLUMNS = [
    *RECENT_LEVELS,
    "year_level",
    "half_year_count",
    "year_count",
    "half_year_total",
    "year_total",
]


def forecast_levels(facts: DataFrame, first_month: date, n_months: int) -> DataFrame:
    """Return one forecast per ``target_month`` and entity with a numeric fact in the preceding six months.

    A level is the signed log of an entity's monthly total. ``actual`` is the target month's level, ``previous`` is
    the prior month's, and ``forecast`` is a ridge regression prediction from the preceding twelve months. The model
    is trained on all months before ``first_month`` and falls back to the recent average if there is no training data.
    """
    first_target = first_month.year * 12 + first_month.month - 1
    target = F.col("target")
    examples = checkpoint(_build_examples(facts, first_target + n_months - 1))
    prediction = _fit(examples.filter(target < first_target))
    return examples.filter(target >= first_target).select(
        "entity",
        F.format_string("%04d-%02d", F.floor(target / 12), target % 12 + 1).alias(
            "target_month"
        ),
        F.col("level_0").alias("actual"),
        F.col("level_1").alias("previous"),
        F.when(is_finite(prediction), prediction).otherwise(0.0).alias("forecast"),
    )


def _fit(examples: DataFrame) -> Column:
    columns = [*INPUT_COLUMNS, "level_0"]
    moments = Moments.of(
        examples.filter(F.forall(as_array(columns), is_finite)), columns
    )
    if moments.n == 0:
        return weighted_sum(RECENT_LEVELS, [1 / ACTIVE_MONTHS] * ACTIVE_MONTHS)
    intercept, weights = moments.ridge(INPUT_COLUMNS, "level_0", PENALTY)
    return weighted_sum(INPUT_COLUMNS, weights, intercept)


def _build_examples(facts: DataFrame, last_target: int) -> DataFrame:
    """Build lag features by summing facts per month, then exploding each total to the 13 target months that use it."""
    facts_with_month = facts.select(
        "entity", "value_num", month_number("fact_time").alias("month")
    )
    lag = F.col("ago")
    lagged_totals = (
        block_filter_pushdown(facts_with_month, "value_num", "month")
        .filter(F.col("month") <= last_target)
        .dropna()
        .groupBy("entity", "month")
        .agg(F.sum("value_num").alias("total"), F.count("*").alias("n"))
        .repartition("entity")
        .withColumn("level", signed_log("total"))
        .withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(HISTORY_MONTHS))))
        .withColumn("target", F.col("month") + lag)
        .filter(F.col("target") <= last_target)
    )

    def sum_lags(name: str, min_lag: int, max_lag: int) -> Column:
        return F.sum(F.when(lag.between(min_lag, max_lag), F.col(name)).otherwise(0))

    examples = lagged_totals.groupBy("entity", "target").agg(
        *(
            sum_lags("level", months, months).alias(f"level_{months}")
            for months in range(ACTIVE_MONTHS + 1)
        ),
        (sum_lags("level", 1, HISTORY_MONTHS) / HISTORY_MONTHS).alias("year_level"),
        F.log1p(sum_lags("n", 1, ACTIVE_MONTHS)).alias("half_year_count"),
        F.log1p(sum_lags("n", 1, HISTORY_MONTHS)).alias("year_count"),
        signed_log(sum_lags("total", 1, ACTIVE_MONTHS)).alias("half_year_total"),
        signed_log(sum_lags("total", 1, HISTORY_MONTHS)).alias("year_total"),
    )
    return examples.filter(F.col("half_year_count") > 0)
