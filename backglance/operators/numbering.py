"""Consecutive row numbers in a global order, without the single partition that ``row_number()`` would require."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import quote_identifier
from backglance.sources.storage import checkpoint, create_small_dataframe


def add_row_numbers(sorted_df: DataFrame, column_name: str) -> DataFrame:
    """Prepend a 1-based row number column to a DataFrame sorted with ``orderBy``, preserving its order.

    One small row per partition is collected and broadcast. The sorted partitions are checkpointed so that their row
    counts cannot change between counting and numbering, even if an executor is lost.
    """
    with_ids = checkpoint(
        sorted_df.withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets, next_row_number = [], 1
    for partition_id, first_id, row_count in sorted(
        with_ids.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets.append((partition_id, next_row_number - first_id))
        next_row_number += row_count
    offsets_df = F.broadcast(
        create_small_dataframe(
            sorted_df.sparkSession, offsets, "_part int, _shift bigint"
        )
    )
    row_number = (F.col("_id") + F.col("_shift")).alias(column_name)
    return with_ids.join(offsets_df, "_part").select(
        row_number, *map(quote_identifier, sorted_df.columns)
    )
