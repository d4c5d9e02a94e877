"""Incrementally refresh a stored feature matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.aggregates import VALUE_COUNT
from backglance.functions.columns import quote_identifier
from backglance.functions.parsing import parse_timestamp
from backglance.operators.matrix import feature_matrix, point_features
from backglance.operators.pairs import prune_facts_to_windows, affected_label_months
from backglance.operators.windows import WindowRequest, summarise_windows
from backglance.plans.features import FeaturePlan
from backglance.sources.batches import KeyedTable, partition_by_month
from backglance.sources.inputs import POINT_KEYS, label_points
from backglance.sources.storage import cached


class StoredMatrix:
    """A table with one row per label point, built once and refreshed with new labels and late-arriving facts.

    Each row records the version that inserted it (``added_in``) and the version that last computed it
    (``computed_in``). A refresh reads only the month partitions and entity buckets its labels and facts can affect.
    """

    def __init__(
        self, spark: SparkSession, path: str, plan: FeaturePlan, n_buckets: int = 1
    ):
        self.table = KeyedTable(
            spark, path, POINT_KEYS, partition_by_month("label_time", n_buckets)
        )
        self.plan = plan

    def build(self, points: DataFrame, facts: DataFrame) -> None:
        """Compute the initial matrix and write it as version 0."""
        versioned_points = points.select(*POINT_KEYS).withColumns(
            {"added_in": F.lit(0), "computed_in": F.lit(0)}
        )
        self.table.upsert(point_features(versioned_points, facts, self.plan), 0)

    def refresh(
        self,
        version: int,
        new_points: DataFrame,
        new_facts: DataFrame,
        all_facts: DataFrame,
    ) -> None:
        """Compute and upsert only the points that are new or have a new fact value in one of their windows.

        ``all_facts`` must include ``new_facts``. Rerunning a completed version is a no-op.
        """
        if self.table.has(version):
            return
        inserts = self.table.unseen(
            label_points(new_points), POINT_KEYS, version
        ).withColumn("added_in", F.lit(version))
        relevant_facts = new_facts.filter(
            F.isnotnull("value") & F.col("attribute").isin(self.plan.attributes)
        )
        candidates = self.table.near(
            affected_label_months(relevant_facts, self.plan.windows),
            ["entity"],
            version,
        ).select(*inserts.columns)
        updates = summarise_windows(
            candidates,
            relevant_facts,
            WindowRequest(self.plan.windows, {"n": VALUE_COUNT}),
        )
        with cached(
            inserts.union(updates.select(*inserts.columns)).withColumn(
                "computed_in", F.lit(version)
            )
        ) as stale_points:
            pruned_facts = prune_facts_to_windows(
                stale_points, all_facts, self.plan.windows
            )
            self.table.upsert(
                point_features(stale_points, pruned_facts, self.plan), version
            )

    def read(self) -> DataFrame:
        """Return the matrix with each row's ``row_state`` in the latest version: inserted, updated or kept."""
        latest_version = self.table.next_batch() - 1
        row_state = (
            F.when(F.col("added_in") == latest_version, "inserted")
            .when(F.col("computed_in") == latest_version, "updated")
            .otherwise("kept")
        )
        return (
            self.table.read()
            .withColumn("row_state", row_state)
            .drop("added_in", "computed_in")
        )


def extend_matrix(matrix: DataFrame, facts: DataFrame, plan: FeaturePlan) -> DataFrame:
    """Backfill only the features missing from a stored matrix, and return it with all features in plan order."""
    labels = matrix.withColumn("label_time", parse_timestamp(F.col("rawtime")))
    passthrough_columns = matrix.drop(*plan.names).columns
    extended = feature_matrix(labels, facts, plan.without(matrix.columns))
    return extended.select(*map(quote_identifier, passthrough_columns + plan.names))
