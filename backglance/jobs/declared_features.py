"""Build the features declared in a feature dictionary."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from backglance.operators.matrix import point_features
from backglance.plans.dictionary import Declarations
from backglance.sources.inputs import with_rawtime
from backglance.sources.storage import create_small_dataframe, write_table

log = logging.getLogger(__name__)


def build_declared_features(
    declarations: Declarations, points: DataFrame, facts: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``<output_dir>/matrix``, which has one column per usable entry; see ``FeaturePlan.storable``.

    Unusable entries are logged and written to ``<output_dir>/unusable_entries`` with the reason for each.
    """
    log_unusable_entries(declarations.unusable)
    unusable_df = create_small_dataframe(
        points.sparkSession,
        declarations.unusable.items(),
        "entry string, reason string",
    )
    write_table(unusable_df.coalesce(1), f"{output_dir}/unusable_entries")
    return write_table(
        with_rawtime(point_features(points, facts, declarations.plan.storable())),
        f"{output_dir}/matrix",
    )


def log_unusable_entries(reasons: Mapping[str, str]) -> None:
    for name, reason in reasons.items():
        log.warning("dictionary entry %s is unusable: %s", name, reason)
