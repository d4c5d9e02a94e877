"""Scores incoming labels with a saved model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.times import timestamp_literal
from backglance.models.inputs import model_inputs
from backglance.models.linear import LinearModel
from backglance.operators.pairs import prune_facts_to_windows
from backglance.sources.batches import PartitionedTable, partition_by_month
from backglance.sources.inputs import POINT_KEYS, prepare_labels
from backglance.sources.storage import cached
from backglance.streaming.base import StreamingQuerySpec, StreamJob


class OutcomeScoring(StreamJob):
    """Writes one ``probability`` per distinct label point at or after ``since``.

    Features are computed from the plan saved with the model. Without a model, probabilities are null. Each micro-batch
    is deduplicated against the affected monthly partitions of the output table, so no streaming state is needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        facts: DataFrame,
        model: LinearModel | None,
        since: datetime,
    ):
        super().__init__(spark, folder)
        self.scores = PartitionedTable(
            spark, f"{folder}/scores", partition_by_month("label_time")
        )
        self.facts = facts
        self.model = model
        self.since = since

    def flows(self, raw_df: DataFrame) -> list[StreamingQuerySpec]:
        points = (
            prepare_labels(raw_df)
            .filter(F.col("label_time") >= timestamp_literal(self.since))
            .select(*POINT_KEYS)
        )
        return [StreamingQuerySpec(points, self.scores, self._store)]

    def read(self) -> DataFrame:
        return self.scores.read()

    def _store(self, points: DataFrame, batch_id: int) -> None:
        with cached(
            self.scores.unseen(points.distinct(), POINT_KEYS, before=batch_id)
        ) as new_points:
            self.scores.append(self._score(new_points), batch_id)

    def _score(self, points: DataFrame) -> DataFrame:
        if self.model is None:
            return points.withColumn("probability", F.lit(None).cast("double"))
        plan = self.model.plan
        features_df = model_inputs(
            points, prune_facts_to_windows(points, self.facts, plan.windows), plan
        )
        return features_df.select(
            *POINT_KEYS, self.model.prediction().alias("probability")
        )
