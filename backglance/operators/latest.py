"""As-of lookups: find the latest value before a timestamp, with unbounded lookback and no range join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from backglance.functions.columns import block_filter_pushdown, named_struct
from backglance.functions.times import month_number, seconds_between


def timestamped_value(value: Column) -> Column:
    """Wrap a fact's non-null ``value`` in a ``(time, value)`` struct, so that the maximum struct is the latest."""
    return F.when(value.isNotNull(), named_struct(time=F.col("fact_time"), value=value))


def aggregate_as_of(
    events: DataFrame,
    value_columns: Sequence[str],
    aggregates: Mapping[str, Column],
    output_filter: Column,
) -> DataFrame:
    """Return each value column's maximum over earlier events, per ``entity`` and ``time`` matching ``output_filter``.

    Events are first grouped by entity and timestamp with ``aggregates``, whose results ``output_filter`` is evaluated
    on. Each entity-month is then sorted separately, seeded with one row that carries forward the earlier months. With
    whole-second timestamps, this bounds each sort to 2.7 million rows, regardless of how many facts an entity has.
    """
    max_columns = [F.max(name).alias(name) for name in value_columns]
    month = month_number("time").alias("month")
    valid_events = block_filter_pushdown(events, "time").dropna(
        subset=["entity", "time"]
    )
    aggregated = valid_events.groupBy("time", "entity").agg(
        *max_columns, *(expr.alias(name) for name, expr in aggregates.items())
    )
    by_timestamp = aggregated.select(
        "entity",
        "time",
        month,
        output_filter.alias("is_wanted"),
        *aggregates,
        *value_columns,
    )

    by_month = by_timestamp.groupBy("entity", "month").agg(
        *max_columns, F.bool_or("is_wanted").alias("is_asked")
    )
    seed_rows = _add_running_max(
        by_month, value_columns, Window.partitionBy("entity").orderBy("month")
    ).filter("is_asked")
    seeded_events = by_timestamp.unionByName(
        seed_rows.drop("is_asked"), allowMissingColumns=True
    )
    as_of_values = _add_running_max(
        seeded_events,
        value_columns,
        Window.partitionBy("entity", "month").orderBy(F.asc_nulls_first("time")),
    )
    return as_of_values.filter("is_wanted").drop("month", "is_wanted")


def get_latest_values(
    points: DataFrame,
    facts: DataFrame,
    attributes: Sequence[str],
    tombstone: str | None,
) -> DataFrame:
    """Return each distinct point with ``<attribute>_latest`` and ``<attribute>_age_seconds``.

    The latest value is the last non-null one, ordered by time and then by string value. If it is the tombstone, both
    columns are null: a deletion masks older values.
    """
    attribute_by_column = {
        f"reading_{index}": attribute for index, attribute in enumerate(attributes)
    }
    value_columns = (
        timestamped_value(F.when(F.col("attribute") == name, F.col("value"))).alias(
            column
        )
        for column, name in attribute_by_column.items()
    )
    history = facts.filter(F.col("attribute").isin(*attributes)).select(
        "entity", "fact_time", *value_columns
    )
    events = history.withColumnRenamed("fact_time", "time").unionByName(
        point_events(points), allowMissingColumns=True
    )

    output_columns = []
    for column, attribute in attribute_by_column.items():
        latest = F.when(~F.col(column).value.eqNullSafe(tombstone), F.col(column))
        output_columns.append(latest.value.alias(f"{attribute}_latest"))
        output_columns.append(
            seconds_between(latest.time, "time").alias(f"{attribute}_age_seconds")
        )
    as_of_values = aggregate_as_of(
        events,
        list(attribute_by_column),
        {"is_point": F.bool_or("is_point")},
        F.col("is_point"),
    )
    return as_of_values.select(
        "entity", F.col("time").alias("label_time"), *output_columns
    )


def point_events(points: DataFrame) -> DataFrame:
    return points.select(
        "entity", F.col("label_time").alias("time"), F.lit(True).alias("is_point")
    )


def _add_running_max(
    df: DataFrame, value_columns: Sequence[str], window_spec: WindowSpec
) -> DataFrame:
    preceding_rows = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: F.max(name).over(preceding_rows) for name in value_columns}
    )
