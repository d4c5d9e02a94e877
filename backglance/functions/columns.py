"""General-purpose helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: Column | str) -> Column:
    return F.col(quote_identifier(column)) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def named_struct(**fields: Column) -> Column:
    """Build a struct column from keyword arguments."""
    return F.named_struct(
        *(arg for name, column in fields.items() for arg in (F.lit(name), column))
    )


def explode_structs(structs: Iterable[Column]) -> Column:
    """Generate one row per struct, with the struct's fields as columns."""
    return F.inline(F.array(*structs))


def all_not_null(*names: str) -> Column:
    """Return a predicate that all the columns are non-null. Unlike ``dropna``, it is transparent to the optimizer."""
    return reduce(operator.and_, map(F.isnotnull, names))


def is_finite(number: Column | str) -> Column:
    """Return a predicate that is false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def cumulative_window(partition_by: Sequence[str], *order_by: str) -> WindowSpec:
    """Return a window spec from the first row of the partition to the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def block_filter_pushdown(df: DataFrame, *names: str) -> DataFrame:
    """Prevent filter pushdown on the named columns without changing the data.

    Spark inlines a column's expression into every filter it pushes down, so a parsed column used in three predicates
    is parsed four times. Filters on a generator's output are never pushed down.
    """
    for name in names:
        df = df.withColumn(name, F.explode(F.array(name)))
    return df
