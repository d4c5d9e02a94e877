"""Streaming jobs over raw facts: entity, attribute, value and time as strings, plus ``landed_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.parsing import parse_number
from backglance.functions.times import format_month
from backglance.operators.flips import merge_segments, build_daily_segments
from backglance.sources.batches import (
    ENTITY_BUCKETS,
    BatchTable,
    KeyedTable,
    PartitionedTable,
    partition_by_entity,
    partition_by_month,
)
from backglance.sources.inputs import (
    SERIES_KEYS,
    filter_valid_facts,
    prepare_facts,
    rejected_facts,
)
from backglance.sources.storage import cached
from backglance.streaming.base import StreamingQuerySpec, StreamJob


class FactIngest(StreamJob):
    """Ingests facts into a typed table, dropping duplicates regardless of how late they arrive.

    Deduplication uses the target table, because streaming state would have to hold a second copy of the log. Lookups
    are pruned to the months, and the entity ``buckets`` within them, that the micro-batch affects.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        super().__init__(spark, folder)
        self.facts = PartitionedTable(
            spark, f"{folder}/facts", partition_by_month("fact_time", buckets)
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def flows(self, raw_df: DataFrame) -> list[StreamingQuerySpec]:
        facts = filter_valid_facts(prepare_facts(raw_df)).select(
            "fact_time", *SERIES_KEYS, "value"
        )
        return [
            StreamingQuerySpec(facts, self.facts, self._add),
            StreamingQuerySpec(
                rejected_facts(raw_df), self.quarantine, self.quarantine.append
            ),
        ]

    def read(self) -> DataFrame:
        return self.facts.read().select(*SERIES_KEYS, "value", "value_num", "fact_time")

    def _add(self, facts: DataFrame, batch_id: int) -> None:
        with cached(facts):
            flagged_df = self.facts.grouped_with_stored(
                facts, facts.columns, batch_id, F.max("is_stored").alias("is_copy")
            )
            new_df = flagged_df.filter(~F.col("is_copy")).drop("is_copy")
            self.facts.append(
                new_df.withColumn("value_num", parse_number(F.col("value"))),
                batch_id,
                dealt=True,
            )


class LatestState(StreamJob):
    """Maintains a serving table of the latest value per entity and attribute.

    A key is deleted when its latest value is the tombstone. Tombstones are retained in streaming state, so an older,
    late-arriving fact cannot undo a deletion. Facts timestamped after their arrival are ignored as clock errors.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tombstone: str = "NA",
        buckets: int = ENTITY_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/latest", SERIES_KEYS, partition_by_entity(buckets)
        )
        self.tombstone = tombstone

    def flows(self, raw_df: DataFrame) -> list[StreamingQuerySpec]:
        latest_df = (
            filter_valid_facts(prepare_facts(raw_df))
            .filter(F.isnotnull("value") & (F.col("fact_time") <= F.col("landed_at")))
            .groupBy(*SERIES_KEYS)
            .agg(F.max(F.struct("fact_time", "value")).alias("latest"))
            .select(*SERIES_KEYS, "latest.value", "latest.fact_time")
            .withColumn("is_deleted", F.col("value") == self.tombstone)
        )
        return [
            StreamingQuerySpec(
                latest_df, self.table, self.table.upsert, output_mode="update"
            )
        ]

    def read(self) -> DataFrame:
        return self.table.read().filter(~F.col("is_deleted")).drop("is_deleted")


class MonthlyClose(StreamJob):
    """Maintains monthly aggregates per entity and attribute, which are final once the month closes.

    A month closes ``grace_days`` after it ends. Numeric facts that arrive later are only counted in ``n_late`` and
    written to the side table ``late_facts``. No streaming state is used: each micro-batch's aggregates are merged with
    the stored aggregates for the affected months.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        attributes: Sequence[str],
        grace_days: int = 7,
        buckets: int = 1,
    ):
        super().__init__(spark, folder)
        self.months = KeyedTable(
            spark,
            f"{folder}/months",
            [*SERIES_KEYS, "fact_month"],
            partition_by_month("fact_month", buckets),
        )
        self.late_facts = BatchTable(spark, f"{folder}/late_facts")
        self.attributes = attributes
        self.grace_days = grace_days

    def flows(self, raw_df: DataFrame) -> list[StreamingQuerySpec]:
        numeric_facts = filter_valid_facts(
            prepare_facts(raw_df, self.attributes)
        ).dropna(subset="value_num")
        is_late = (
            F.datediff(F.to_date("landed_at"), F.last_day(F.to_date("fact_time")))
            > self.grace_days
        )
        metrics_df = numeric_facts.select(
            *SERIES_KEYS,
            F.trunc(F.to_date("fact_time"), "month").alias("fact_month"),
            (~is_late).cast("bigint").alias("n_on_time"),
            is_late.cast("bigint").alias("n_late"),
            *(
                F.when(~is_late, F.col("value_num")).alias(name)
                for name in ("value_sum", "value_min", "value_max")
            ),
        )
        return [
            StreamingQuerySpec(metrics_df, self.months, self._merge),
            StreamingQuerySpec(
                numeric_facts.filter(is_late), self.late_facts, self.late_facts.append
            ),
        ]

    def read(self) -> DataFrame:
        return self.months.read().withColumn("fact_month", format_month("fact_month"))

    def _merge(self, metrics_df: DataFrame, batch_id: int) -> None:
        with cached(self._added_up(metrics_df)) as new_df:
            stored_df = self.months.near(new_df, self.months.keys, before=batch_id)
            self.months.upsert(
                (
                    new_df
                    if stored_df is None
                    else self._added_up(new_df.unionByName(stored_df))
                ),
                batch_id,
            )

    def _added_up(self, metrics_df: DataFrame) -> DataFrame:
        agg_funcs = {
            "n_on_time": F.sum,
            "n_late": F.sum,
            "value_sum": F.sum,
            "value_min": F.min,
            "value_max": F.max,
        }
        return metrics_df.groupBy(*self.months.keys).agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )


class ValueChangeCounts(StreamJob):
    """Counts value changes per entity and attribute, ordered by event time rather than arrival time.

    A late value can affect the count anywhere in the history. Each micro-batch therefore recomputes the affected days
    from their stored values, then rolls days up into the affected months, and months into the affected series.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        attributes: Sequence[str],
        buckets: int = 1,
    ):
        super().__init__(spark, folder)
        by_month = partition_by_month("month", buckets)
        by_entity = partition_by_entity(buckets * ENTITY_BUCKETS)
        self.values = PartitionedTable(spark, f"{folder}/values", by_month)
        self.days = KeyedTable(spark, f"{folder}/days", [*SERIES_KEYS, "day"], by_month)
        self.months = KeyedTable(
            spark, f"{folder}/months", [*SERIES_KEYS, "month"], by_entity
        )
        self.counts = KeyedTable(spark, f"{folder}/counts", SERIES_KEYS, by_entity)
        self.attributes = attributes

    def flows(self, raw_df: DataFrame) -> list[StreamingQuerySpec]:
        facts = filter_valid_facts(prepare_facts(raw_df, self.attributes)).dropna(
            subset="value"
        )
        values_df = facts.select(
            *SERIES_KEYS, F.to_date("fact_time").alias("day"), "fact_time", "value"
        )
        return [StreamingQuerySpec(_with_month(values_df), self.counts, self._recount)]

    def read(self) -> DataFrame:
        return self.counts.read()

    def _recount(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.values.append(batch_df, batch_id)
            values_df = self.values.near(batch_df, self.days.keys, before=batch_id + 1)
            self.days.upsert(
                _with_month(build_daily_segments(values_df, SERIES_KEYS)), batch_id
            )

            daily_df = self.days.near(batch_df, self.months.keys, before=batch_id + 1)
            self.months.upsert(merge_segments(daily_df, self.months.keys), batch_id)

            monthly_df = self.months.near(batch_df, SERIES_KEYS, before=batch_id + 1)
            output_columns = F.col("flips").alias("num_flips"), F.col(
                "closing.value"
            ).alias("last_text")
            self.counts.upsert(
                merge_segments(monthly_df, SERIES_KEYS).select(
                    *SERIES_KEYS, "n_values", *output_columns
                ),
                batch_id,
            )


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("day", "month"))
