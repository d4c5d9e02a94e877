"""Column functions for Student's t-distribution with arbitrary degrees of freedom.

With ``t = sqrt(df) * tan(angle)`` the density is proportional to ``cos(angle) ** (df - 1)``. This is smooth and, for
large ``df``, concentrated at small angles, so low-order Gauss-Legendre quadrature is accurate to twelve digits.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(32)
_NEWTON_STEPS = 30


def two_sided_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value for ``t``, or null if either argument is null. ``t`` may be infinite."""

    def tail_probability(t_values: pa.Array, df_values: pa.Array) -> pa.Array:
        abs_t = np.abs(t_values.to_numpy(zero_copy_only=False))
        df = df_values.to_numpy(zero_copy_only=False)
        return pa.array(
            np.clip(1 - _central_probability(np.arctan(abs_t / np.sqrt(df)), df), 0, 1),
            from_pandas=True,
        )

    return F.arrow_udf(tail_probability, "double")(
        t.cast("double"), degrees_of_freedom.cast("double")
    )


def critical_value(degrees_of_freedom: Column, confidence: float) -> Column:
    """Return the two-sided critical value at the given confidence level, or null if ``degrees_of_freedom`` is null."""

    def quantile(df_values: pa.Array) -> pa.Array:
        df, inverse_indices = np.unique(
            df_values.to_numpy(zero_copy_only=False), return_inverse=True
        )
        angle = np.zeros(len(df))
        target_area = confidence * _integrate_density(_max_angle(df), df)
        for _ in range(_NEWTON_STEPS):
            angle += (target_area - _integrate_density(angle, df)) / _density(angle, df)
        return pa.array(
            (np.sqrt(df) * np.tan(angle))[inverse_indices], from_pandas=True
        )

    return F.arrow_udf(quantile, "double")(degrees_of_freedom.cast("double"))


def _central_probability(angle: np.ndarray, df: np.ndarray) -> np.ndarray:
    return _integrate_density(
        np.minimum(angle, _max_angle(df)), df
    ) / _integrate_density(_max_angle(df), df)


def _max_angle(df: np.ndarray) -> np.ndarray:
    return np.minimum(np.pi / 2, 9 / np.sqrt(df))


def _integrate_density(angle: np.ndarray, df: np.ndarray) -> np.ndarray:
    return (
        angle
        / 2
        * (_density(angle[:, None] * (_NODES + 1) / 2, df[:, None]) @ _WEIGHTS)
    )


def _density(angle: np.ndarray, df: np.ndarray) -> np.ndarray:
    return np.exp((df - 1) / 2 * np.log1p(-np.sin(angle) ** 2))
