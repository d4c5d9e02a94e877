"""Streaming jobs that maintain feature matrices from streams of facts, labels or both."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.times import (
    ONE_MICROSECOND,
    interval_literal,
    timestamp_literal,
)
from backglance.operators.layout import Layout
from backglance.operators.matrix import feature_matrix, point_features
from backglance.operators.pairs import (
    prune_facts_to_windows,
    affected_label_months,
    window_months,
)
from backglance.operators.summaries import merge
from backglance.operators.windows import summarise_windows
from backglance.plans.features import FeaturePlan, PlanError
from backglance.sources.batches import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    partition_by_month,
)
from backglance.sources.inputs import (
    POINT_KEYS,
    filter_valid_facts,
    prepare_facts,
    prepare_labels,
)
from backglance.sources.storage import cached
from backglance.streaming.base import StreamingQuerySpec, StreamJob


class FactsToFeatures(StreamJob):
    """Incrementally updates features for a fixed set of label points as raw facts arrive, in any order.

    Each row stores the summaries (partial aggregates) used to compute its features. A micro-batch is aggregated on
    its own and merged into the affected rows, so neither earlier facts nor the labels are read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        points: DataFrame,
        plan: FeaturePlan,
        buckets: int = 1,
    ):
        super().__init__(spark, folder)
        self.matrix = KeyedTable(
            spark,
            f"{folder}/matrix",
            POINT_KEYS,
            partition_by_month("label_time", buckets),
        )
        self.points = points.select(*POINT_KEYS)
        self.layout = Layout(plan)
        if not self.layout.sources:
            raise PlanError("no column of the plan depends on facts")
        if not self.layout.is_mergeable:
            raise PlanError(
                "flips and rank slopes cannot be updated from the new facts alone"
            )

    def flows(self, raw_df: DataFrame) -> list[StreamingQuerySpec]:
        facts = self.layout.source_facts(
            prepare_facts(raw_df, self.layout.plan.attributes)
        )
        return [
            StreamingQuerySpec(
                facts.select("entity", "source", "value", "value_num", "fact_time"),
                self.matrix,
                self._update,
            )
        ]

    def read(self) -> DataFrame:
        return self.matrix.read().drop("summaries")

    def _update(self, facts: DataFrame, batch_id: int) -> None:
        with cached(facts):
            candidates_df = self.matrix.near(
                affected_label_months(facts, self.layout.windows),
                ["entity"],
                before=batch_id,
            )
            if candidates_df is None:
                self._store(
                    summarise_windows(
                        self.points, facts, self.layout.request(keep_points=True)
                    ),
                    batch_id,
                )
            else:
                self._merge(
                    candidates_df.select(*POINT_KEYS, "summaries"), facts, batch_id
                )

    def _merge(self, candidates_df: DataFrame, facts: DataFrame, batch_id: int) -> None:
        request = self.layout.request(keep_points=False)
        with cached(candidates_df), cached(
            summarise_windows(candidates_df.select(*POINT_KEYS), facts, request)
        ) as new_df:
            stored_df = candidates_df.join(
                new_df.select(*POINT_KEYS), POINT_KEYS, "semi"
            )
            combined_df = new_df.unionByName(
                stored_df.select(*POINT_KEYS, F.inline("summaries"))
            ).repartition(*POINT_KEYS)
            self._store(
                merge(
                    combined_df,
                    [*POINT_KEYS, "window_no", "source"],
                    self.layout.statistics,
                ),
                batch_id,
            )

    def _store(self, summaries: DataFrame, batch_id: int) -> None:
        summary_struct = F.when(
            F.isnotnull("source"),
            F.struct("window_no", "source", *self.layout.statistics),
        )
        grouped_df = self.layout.gather(
            summaries, POINT_KEYS, F.collect_list(summary_struct).alias("summaries")
        )
        self.matrix.upsert(
            self.layout.to_columns(grouped_df, [*POINT_KEYS, "summaries"]), batch_id
        )


class LabelsToFeatures(StreamJob):
    """Enriches each incoming raw label row with features computed from stored, typed facts."""

    def __init__(
        self, spark: SparkSession, folder: str, facts: DataFrame, plan: FeaturePlan
    ):
        super().__init__(spark, folder)
        self.matrix = BatchTable(spark, f"{folder}/matrix")
        self.facts = facts
        self.plan = plan

    def flows(self, raw_df: DataFrame) -> list[StreamingQuerySpec]:
        return [
            StreamingQuerySpec(
                prepare_labels(raw_df.drop("landed_at")), self.matrix, self._answer
            )
        ]

    def read(self) -> DataFrame:
        return self.matrix.read()

    def _answer(self, labels: DataFrame, batch_id: int) -> None:
        facts = prune_facts_to_windows(labels, self.facts, self.plan.windows)
        self.matrix.append(feature_matrix(labels, facts, self.plan), batch_id)


class FactLabelStreamJoin(StreamJob):
    """Builds features from a stream of raw facts and a stream of raw labels, both ordered by ``landed_at``.

    A fact contributes to a point if it arrives at most ``grace`` after the label time. A point stays pending until a
    fact arrives after that deadline, and is then computed and written once. ``close`` flushes any pending points.

    Each micro-batch saves the points still pending, so finalised points are never reprocessed. Micro-batches write
    to the matrix with even batch IDs; odd IDs are reserved for ``close``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        plan: FeaturePlan,
        grace: timedelta,
        buckets: int = 1,
    ):
        super().__init__(spark, folder)
        self.facts = PartitionedTable(
            spark, f"{folder}/facts", partition_by_month("fact_time", buckets)
        )
        self.waiting = BatchTable(spark, f"{folder}/waiting")
        self.matrix = PartitionedTable(
            spark, f"{folder}/matrix", partition_by_month("label_time", buckets)
        )
        self.plan = plan
        self.grace = grace

    def flows(
        self, raw_facts: DataFrame, raw_labels: DataFrame
    ) -> list[StreamingQuerySpec]:
        facts = filter_valid_facts(prepare_facts(raw_facts, self.plan.attributes))
        points = prepare_labels(raw_labels).select(*POINT_KEYS).dropna()
        return [
            StreamingQuerySpec(
                facts.unionByName(points, allowMissingColumns=True),
                self.waiting,
                self._advance,
            )
        ]

    def close(self) -> None:
        """Flush pending points using the facts received so far. Call this when the input has ended."""
        self._store(self.waiting.last(), 2 * self.waiting.next_batch() - 1)

    def read(self) -> DataFrame:
        return self.matrix.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.facts.append(
                batch_df.filter(F.isnull("label_time")).drop("label_time"), batch_id
            )
            new_points = batch_df.select(*POINT_KEYS).dropna()
            pending_points = self.waiting.last(before=batch_id)
            points = (
                new_points
                if pending_points is None
                else new_points.unionByName(pending_points)
            ).distinct()
            max_landed_at = batch_df.agg(F.max("landed_at")).first()[0]
            if max_landed_at is not None:
                is_ready = F.col("label_time") < timestamp_literal(
                    max_landed_at
                ) - interval_literal(self.grace)
                self._store(points.filter(is_ready), 2 * batch_id)
                points = points.filter(~is_ready)
            self.waiting.append(points, batch_id)

    def _store(self, ready_points: DataFrame, matrix_batch_id: int) -> None:
        if self.matrix.has(matrix_batch_id):
            return
        with cached(
            self.matrix.unseen(ready_points, POINT_KEYS, before=matrix_batch_id)
        ) as points:
            facts = self.facts.near(
                window_months(points, self.plan.windows),
                ["entity"],
                self.facts.next_batch(),
            )
            facts_with_known_at = facts.withColumn(
                "known_at",
                F.col("landed_at") - interval_literal(self.grace + ONE_MICROSECOND),
            )
            self.matrix.append(
                point_features(points, facts_with_known_at, self.plan), matrix_batch_id
            )
