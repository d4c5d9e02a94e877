"""Statistics and transforms of whole series."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.times import timestamp_literal
from backglance.operators import fourier
from backglance.operators.refit import clipped_statistics, robust_trend
from backglance.operators.series import (
    geometric_mean,
    rank_regression,
    slope_significance,
)
from backglance.operators.spectrum import activity_amplitudes
from backglance.plans.lookback import Months
from backglance.sources.inputs import SERIES_KEYS, fact_number, in_date_range
from backglance.sources.storage import new_run_dir, write_table
from backglance.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

YEAR_END = datetime(2025, 1, 1)


def series_geometric_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the geometric mean per entity and numeric attribute over the full history."""
    return geometric_mean(Warehouse(spark, sf_dir).facts(), SERIES_KEYS, fact_number())


def series_rank_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a rank regression per entity and attribute."""
    return rank_regression(Warehouse(spark, sf_dir).facts(), SERIES_KEYS, fact_number())


def attribute_rank_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a rank regression per attribute across all entities to measure how uniformly its values are distributed."""
    return rank_regression(
        Warehouse(spark, sf_dir).facts(), ["attribute"], fact_number()
    )


def rank_regression_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit rank regressions to each entity's spend and funds, with standard errors to assess fit quality."""
    return rank_regression(
        Warehouse(spark, sf_dir).facts("spend", "funds"),
        SERIES_KEYS,
        fact_number(),
        errors=True,
    )


def rank_regression_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rank regression slope per entity and attribute, with its 95% confidence interval and significance."""
    fits = slope_significance(
        rank_regression(
            Warehouse(spark, sf_dir).facts(), SERIES_KEYS, fact_number(), errors=True
        )
    )
    return fits.select(*SERIES_KEYS, "n", "slope", "slope_half_width", "significance")


def fourier_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Fourier coefficients of each valid series."""
    return fourier.explode_samples(
        fourier.forward_transform(_load_validated_series(spark, sf_dir)), "k"
    )


def fourier_inverse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the inverse Fourier transform of each valid series, treating its values as coefficients."""
    return fourier.explode_samples(
        fourier.inverse_transform(_load_validated_series(spark, sf_dir)), "j"
    )


def fourier_low_pass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a low-pass filter to each valid series, removing components with a period under eight samples."""
    return fourier.explode_samples(
        fourier.low_pass(
            Warehouse(spark, sf_dir).table("signal_series"), shortest_period=8
        ),
        "j",
    )


def activity_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the amplitude spectrum of hourly spend and funds fact counts to guide window selection."""
    attributes = ["spend", "funds"]
    return activity_amplitudes(
        Warehouse(spark, sf_dir).facts(*attributes), attributes, YEAR_END, hours=32_768
    )


def robust_gradient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each entity's funds trend over two years, with and without downweighting outliers."""
    fact_time = F.col("fact_time")
    start = Months(24).first_instant(YEAR_END)
    funds = Warehouse(spark, sf_dir).facts("funds")
    value = F.when(
        (fact_time >= timestamp_literal(start))
        & (fact_time < timestamp_literal(YEAR_END)),
        F.col("value_num"),
    )
    return robust_trend(
        funds.filter(in_date_range(funds, start.date(), YEAR_END.date())),
        ["entity"],
        value,
        refits=10,
    )


def clipped_series_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics of each entity's spend and funds after removing outliers by sigma clipping."""
    facts = Warehouse(spark, sf_dir).facts("spend", "funds")
    return clipped_statistics(
        facts, SERIES_KEYS, fact_number(), deviations=3, most_clips=10
    )


def _load_validated_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the IDs of the invalid series, which the transforms skip, and return all series unfiltered."""
    series = Warehouse(spark, sf_dir).table("signal_series")
    path = new_run_dir(spark, "unsound-series")
    write_table(fourier.find_invalid_series(series), path)
    log.info("the ids of unsound series are in %s", path)
    return series
