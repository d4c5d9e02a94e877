"""Discrete Fourier transforms of series of any length.

The forward transform is ``X_k = sum of x_j * exp(+2 pi i j k / n)``, unscaled; the inverse negates the exponent and
divides by ``n``. A series is one row with an ``array<struct<re, im>>``, so transforms require no shuffle.
A series is *valid* if it has at least one sample and every ``re`` and ``im`` is a finite number.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import is_finite

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLES_TYPE = "array<struct<re: double, im: double>>"


def forward_transform(series: DataFrame) -> DataFrame:
    """Replace the ``samples`` of every valid series with their Fourier coefficients."""
    return _map_samples(series, lambda x: np.fft.ifft(x, norm="forward"))


def inverse_transform(series: DataFrame) -> DataFrame:
    """Replace the Fourier coefficients in ``samples`` with their inverse transform for every valid series."""
    return _map_samples(series, lambda x: np.fft.fft(x, norm="forward"))


def low_pass(series: DataFrame, shortest_period: int) -> DataFrame:
    """Remove frequency components with a period below ``shortest_period`` samples from every valid series."""

    def smooth(x: np.ndarray) -> np.ndarray:
        n = x.shape[1]
        frequencies = np.minimum(np.arange(n), n - np.arange(n))
        smoothed = np.fft.ifft(np.fft.fft(x) * (shortest_period * frequencies <= n))
        return np.where(x.imag.any(axis=1, keepdims=True), smoothed, smoothed.real)

    return _map_samples(series, smooth)


def find_invalid_series(series: DataFrame) -> DataFrame:
    """Return the series that the transforms drop as invalid, with a ``reason`` column in place of ``samples``."""
    reason = F.when(F.size("samples") > 0, "missing_or_infinite_sample").otherwise(
        "no_samples"
    )
    return (
        series.filter(~_is_valid_series()).withColumn("reason", reason).drop("samples")
    )


def explode_samples(series: DataFrame, index_column: str) -> DataFrame:
    """Return one row per sample with the other series columns, its position as ``index_column``, ``re`` and ``im``."""
    samples = series.select("*", F.posexplode("samples").alias(index_column, "sample"))
    return samples.select("*", "sample.re", "sample.im").drop("samples", "sample")


def series_from_bins(amounts: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Sum ``amount`` per key and ``bin`` into real-valued series of ``length`` samples; empty bins are 0.

    Rows are aggregated before ``collect_list``, so no task holds more than ``length`` values per key.
    """

    @_samples_udf
    def scatter(sparse_bins: pa.Array) -> pa.Array:
        entries = sparse_bins.flatten()
        row_indices = np.repeat(
            np.arange(len(sparse_bins)), sparse_bins.value_lengths().to_numpy()
        )
        dense = np.zeros((len(sparse_bins), length), complex)
        dense[row_indices, entries.field("bin").to_numpy()] = entries.field(
            "amount"
        ).to_numpy()
        return _to_list_array(dense.ravel(), np.full(len(sparse_bins), length))

    valid_amounts = amounts.filter(
        F.col("bin").between(0, length - 1) & F.isnotnull("amount")
    )
    bins = valid_amounts.groupBy(*keys, "bin").agg(
        F.sum("amount").cast("double").alias("amount")
    )
    sparse_series = bins.groupBy(*keys).agg(
        F.collect_list(F.struct("bin", "amount")).alias("samples")
    )
    return sparse_series.withColumn("samples", scatter("samples"))


def _is_valid_series() -> Column:
    all_finite = F.forall(
        "samples", lambda sample: is_finite(sample.re) & is_finite(sample.im)
    )
    return F.coalesce((F.size("samples") > 0) & all_finite, F.lit(False))


def _samples_udf(
    function: Callable[[pa.Array], pa.Array],
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF, marked nondeterministic only so Spark never inlines it into a filter and runs it twice."""
    return F.arrow_udf(function, SAMPLES_TYPE).asNondeterministic()


def _map_samples(
    series: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``transform`` to the valid series, stacking each batch's equal-length series as rows of a matrix."""

    @_samples_udf
    def transform_batch(samples: pa.Array) -> pa.Array:
        flat_samples = samples.flatten()
        lengths = samples.value_lengths().to_numpy()
        values = (
            flat_samples.field("re").to_numpy()
            + 1j * flat_samples.field("im").to_numpy()
        )
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths):
            indices = starts[lengths == length, None] + np.arange(length)
            values[indices] = transform(values[indices])
        return _to_list_array(values, lengths)

    return series.filter(_is_valid_series()).withColumn(
        "samples", transform_batch(F.col("samples").cast(SAMPLES_TYPE))
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    flat_samples = pa.StructArray.from_arrays([values.real, values.imag], ["re", "im"])
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), flat_samples
    )
