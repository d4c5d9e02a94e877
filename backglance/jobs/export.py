"""Export feature matrices for downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame

from backglance.operators.cutoffs import features_at
from backglance.operators.numbering import add_row_numbers
from backglance.plans.features import FeaturePlan
from backglance.sources.inputs import with_rawtime
from backglance.sources.storage import cached, write_table


def export_in_time_order(matrix: DataFrame, path: str) -> DataFrame:
    """Add ``row_no`` and write the matrix globally sorted by label time and entity, across files in name order."""
    with cached(matrix):
        numbered_df = add_row_numbers(matrix.orderBy("label_time", "entity"), "row_no")
    return write_table(with_rawtime(numbered_df), path)


def publish_snapshot(
    cutoff: datetime, facts: DataFrame, plan: FeaturePlan, path: str
) -> DataFrame:
    """Overwrite the previous snapshot with every known entity's features as of ``cutoff``."""
    return write_table(features_at([cutoff], facts, plan).drop("label_time"), path)
