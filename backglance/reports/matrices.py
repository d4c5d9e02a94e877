"""Column-level reports on a feature matrix."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backglance.functions.aggregates import STANDARD
from backglance.functions.columns import explode_structs, quote_identifier, named_struct
from backglance.functions.times import format_month
from backglance.operators.matrix import as_array, point_features, to_long
from backglance.plans.features import Feature, FeatureColumn, FeaturePlan
from backglance.plans.lookback import Lookback
from backglance.sources.storage import create_small_dataframe

_PARTIAL_RESULTS = "count", "min", "max", "sum"


def profile_columns(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the non-null count, min, max and mean of each named numeric column.

    Spark does not generate code for an aggregation over a thousand columns, so each record batch is aggregated column
    by column in Arrow, and Spark merges the partial aggregates.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                column.cast(pa.float64(), safe=False) for column in batch.columns
            ]
            partial = {
                name: [pc.call_function(name, [column]) for column in columns]
                for name in _PARTIAL_RESULTS
            }
            yield pa.record_batch({"column_no": range(len(columns)), **partial})

    schema = "column_no bigint, count bigint, min double, max double, sum double"
    partials = matrix.select(*map(quote_identifier, names)).mapInArrow(
        aggregate_batches, schema
    )
    column_stats = partials.groupBy("column_no").agg(
        F.sum("count").alias("n_filled"),
        F.min("min").alias("cell_min"),
        F.max("max").alias("cell_max"),
        F.try_divide(F.sum("sum"), F.sum("count")).alias("cell_mean"),
    )
    names_df = create_small_dataframe(
        matrix.sparkSession, enumerate(names), "column_no int, column_name string"
    )
    return (
        names_df.join(column_stats, "column_no", "left")
        .drop("column_no")
        .fillna({"n_filled": 0})
    )


def monthly_drift(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the non-null count, mean and mean ``shift`` (in overall standard deviations) per feature and label month.

    The overall mean and standard deviation are derived from the monthly statistics, so the matrix is scanned once.
    """
    long_df = to_long(matrix, [format_month("label_time").alias("label_month")], names)
    monthly_stats = long_df.groupBy("feature", "label_month").agg(
        F.count("*").alias("n_points"),
        F.count("result").alias("n_filled"),
        F.avg("result").alias("month_mean"),
        F.var_pop("result").alias("variance"),
        F.min("result").alias("least"),
        F.max("result").alias("greatest"),
    )
    n, mean, mean_diff = map(F.col, ("n_filled", "month_mean", "distance"))
    feature_window = Window.partitionBy("feature")
    overall_n = F.sum(n).over(feature_window)
    overall_mean = F.try_divide(F.sum(n * mean).over(feature_window), overall_n)
    sum_of_squares = F.sum(n * (F.col("variance") + mean_diff * mean_diff)).over(
        feature_window
    )
    has_variance = F.min("least").over(feature_window) < F.max("greatest").over(
        feature_window
    )
    shift = F.when(
        has_variance, F.try_divide(mean_diff, F.sqrt(sum_of_squares / (overall_n - 1)))
    )
    centred = monthly_stats.withColumn("distance", mean - overall_mean)
    return centred.select(
        "feature",
        "label_month",
        "n_points",
        "n_filled",
        "month_mean",
        shift.alias("shift"),
    )


def column_correlations(matrix: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each pair of named columns, over the ``n`` rows where both are non-null.

    Values are paired within each row and partially aggregated in the same task, so each task shuffles only one
    partial aggregate per column pair.
    """
    names = sorted(names)
    non_null_pairs = (
        matrix.select(as_array(names).alias("cells"))
        .select("cells", F.posexplode("cells").alias("b", "y"))
        .filter(F.isnotnull("y"))
        .select("b", "y", F.posexplode(F.slice("cells", 1, F.col("b"))).alias("a", "x"))
        .filter(F.isnotnull("x"))
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.when(
        both_vary,
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")),
    )
    correlations = non_null_pairs.groupBy("a", "b").agg(
        F.count("*").alias("n"), pearson.alias("correlation")
    )
    pairs = [(a, b, names[a], names[b]) for a, b in combinations(range(len(names)), 2)]
    pairs_df = create_small_dataframe(
        matrix.sparkSession, pairs, "a int, b int, feature_a string, feature_b string"
    )
    return (
        pairs_df.join(correlations, ["a", "b"], "left").drop("a", "b").fillna({"n": 0})
    )


def arrival_leakage(
    points: DataFrame, facts: DataFrame, attribute: str, window: Lookback
) -> DataFrame:
    """Compare an attribute's count and sum per point over the full history and over the facts known at label time.

    A difference indicates leakage: a model trained on the historical matrix sees late-arriving facts that would not
    have been available in production.
    """
    known_at_cols = {"full": "fact_time", "known": "landed_at"}
    views = (
        named_struct(attribute=F.lit(view), known_at=F.col(time_col))
        for view, time_col in known_at_cols.items()
    )
    facts_by_view = (
        facts.filter(F.col("attribute") == attribute)
        .drop("attribute")
        .select("*", explode_structs(views))
    )
    columns = tuple(
        FeatureColumn(f"{view}_{aggregate}", Feature(view), STANDARD[aggregate], window)
        for aggregate in ("count", "sum")
        for view in known_at_cols
    )
    matrix = point_features(points, facts_by_view, FeaturePlan(columns))
    return matrix.withColumn("differs", F.col("full_count") != F.col("known_count"))
