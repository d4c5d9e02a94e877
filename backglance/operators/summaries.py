"""Compute and merge named statistics over DataFrames."""

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from backglance.functions.columns import (
    alias_columns,
    quote_identifier,
    cumulative_window,
)
from backglance.functions.statistics import Mergeable, Statistic, TimestampedStatistic
from backglance.operators.skew import repartition_for_tasks


def select_statistic_inputs(
    facts: DataFrame,
    passthrough_cols: Sequence[Column | str],
    statistics: Mapping[str, Statistic],
) -> DataFrame:
    """Project the facts to ``passthrough_cols`` and the input columns of the statistics."""
    input_names = _input_column_names(statistics)
    statistic_by_input = {
        input_names[statistic.reading_key]: statistic
        for statistic in statistics.values()
    }
    return facts.select(
        *passthrough_cols,
        *(
            statistic.reading().alias(name)
            for name, statistic in statistic_by_input.items()
        ),
    )


def rank_statistic_inputs(
    inputs: DataFrame, statistics: Mapping[str, Statistic], num_tasks: int = 1
) -> DataFrame:
    """Rank each entity's inputs by time and value if an earliest or latest value is needed. For unskewed entities.

    Spark uses sort-based aggregation when the buffer holds a struct of time and value. Numeric ranks allow hash
    aggregation, so each fact is sorted once instead of once per window that contains it. String inputs force
    sort-based aggregation regardless, so the inputs are returned unchanged if any is a string.
    """
    input_names = _input_column_names(statistics)
    dtypes = dict(inputs.dtypes)
    cols_to_rank = [
        input_names[statistic.reading_key]
        for statistic in statistics.values()
        if isinstance(statistic, TimestampedStatistic)
    ]
    if not cols_to_rank or any(
        dtypes[name] == "string" for name in input_names.values()
    ):
        return inputs
    entity_window = Window.partitionBy("entity")
    ranks = {
        _rank_column_name(name): F.row_number().over(
            entity_window.orderBy("fact_time", name)
        )
        for name in cols_to_rank
    }
    # Restore the input order after ranking, so that requesting a latest value does not change the rounding of sums.
    indexed = repartition_for_tasks(inputs, num_tasks, "entity").withColumn(
        "arrival", F.monotonically_increasing_id()
    )
    return (
        indexed.withColumns(ranks)
        .sortWithinPartitions("entity", "arrival")
        .drop("arrival")
    )


def summarise(
    inputs: DataFrame, keys: Sequence[str], statistics: Mapping[str, Statistic]
) -> DataFrame:
    """Aggregate the output of ``select_statistic_inputs`` by ``keys``, with one summary column per statistic.

    Inputs may include a ``near`` column (see ``Statistic.summarise_near``) and ranks from ``rank_statistic_inputs``.
    """
    input_names = _input_column_names(statistics)
    reference_time = F.col("near") if "near" in inputs.columns else F.lit(0)

    def build_agg_expr(statistic: Statistic) -> Column:
        name = input_names[statistic.reading_key]
        if (
            isinstance(statistic, TimestampedStatistic)
            and _rank_column_name(name) in inputs.columns
        ):
            return statistic.summarise_by_place(
                F.col(name), F.col(_rank_column_name(name))
            )
        return statistic.summarise_near(F.col(name), reference_time)

    agg_exprs = {
        name: build_agg_expr(statistic) for name, statistic in statistics.items()
    }
    return inputs.groupBy(*map(quote_identifier, keys)).agg(*alias_columns(agg_exprs))


def merge(
    summaries: DataFrame, keys: Sequence[str], statistics: Mapping[str, Mergeable]
) -> DataFrame:
    """Merge partial summaries by ``keys``. Expects few rows per group."""
    keys = [quote_identifier(key) for key in keys]
    merge_exprs = {
        name: statistic.merge(F.col(name)) for name, statistic in statistics.items()
    }
    return (
        _propagate_origins(summaries, statistics, Window.partitionBy(*keys))
        .groupBy(*keys)
        .agg(*alias_columns(merge_exprs))
    )


def merge_preceding(
    cells: DataFrame,
    probes: DataFrame,
    partition_keys: Sequence[str],
    statistics: Mapping[str, Mergeable],
    num_tasks: int = 1,
) -> DataFrame:
    """For each probe row, merge the cells (partial summaries) in its partition with a strictly lower ``position``.

    Cells and probes are sorted together and merged over one cumulative window, so the cost scales with the sum of
    their row counts rather than the product. Probes with no preceding cell are dropped.
    """
    # ``is_cell`` is null for probes, so they sort before cells at the same position.
    combined = cells.withColumn("is_cell", F.lit(True)).unionByName(
        probes, allowMissingColumns=True
    )
    if num_tasks > 1:
        combined = repartition_for_tasks(combined, num_tasks, *partition_keys)
    window_spec = cumulative_window(partition_keys, "position", "is_cell")
    merge_exprs = {
        name: statistic.merge(F.col(name), window_spec)
        for name, statistic in statistics.items()
    }
    is_matched_probe = F.isnull("is_cell") & (F.count("is_cell").over(window_spec) > 0)
    return (
        _propagate_origins(combined, statistics, window_spec)
        .select(
            *map(quote_identifier, probes.columns),
            *alias_columns(merge_exprs),
            is_matched_probe.alias("is_answered"),
        )
        .filter("is_answered")
        .drop("is_answered", "position")
    )


def _input_column_names(statistics: Mapping[str, Statistic]) -> dict[Hashable, str]:
    keys = dict.fromkeys(statistic.reading_key for statistic in statistics.values())
    return {key: f"reading_{index}" for index, key in enumerate(keys)}


def _rank_column_name(input_name: str) -> str:
    return f"{input_name}_place"


def _propagate_origins(
    summaries: DataFrame, statistics: Mapping[str, Mergeable], window_spec: WindowSpec
) -> DataFrame:
    """Add the first non-null origin over ``window_spec`` to each power-sum struct as ``shared_origin`` for merging."""
    names = [name for name, statistic in statistics.items() if statistic.has_origin]
    if not names:
        return summaries
    origins = {
        f"{name}_origin": F.first(f"{name}.origin", ignorenulls=True).over(window_spec)
        for name in names
    }
    updated_structs = {
        name: F.struct(f"{name}.*", F.col(f"{name}_origin").alias("shared_origin"))
        for name in names
    }
    return summaries.withColumns(origins).withColumns(updated_structs)
