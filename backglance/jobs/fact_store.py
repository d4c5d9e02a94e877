"""A fact store with one current value per entity, attribute and time, maintained by incremental upserts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backglance.functions.parsing import parse_number
from backglance.functions.times import format_timestamp
from backglance.sources.batches import BatchTable, KeyedTable, partition_by_month
from backglance.sources.inputs import (
    SERIES_KEYS,
    filter_valid_facts,
    prepare_facts,
    rejected_facts,
)
from backglance.sources.storage import cached

# ``fact_time`` comes first because Spark's prefix sort compares the first key without reading rows, and times rarely tie.
FACT_KEY = ["fact_time", *SERIES_KEYS]


class FactStore:
    """Keeps the latest row per key by ``landed_at``, with ties broken by the largest value.

    A key is deleted if its latest row is a tombstone. Tombstones are retained, so the result does not depend on how
    the input is split into loads. A load reads only the affected month partitions and entity ``buckets`` within them.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        tombstone: str = "NA",
        buckets: int = 1,
    ):
        self.table = KeyedTable(
            spark,
            f"{base_path}/facts",
            FACT_KEY,
            partition_by_month("fact_time", buckets),
        )
        self.quarantine = BatchTable(spark, f"{base_path}/quarantine")
        self.tombstone = tombstone

    def merge(self, raw_facts: DataFrame, load: int) -> None:
        """Upsert raw rows with a ``landed_at`` column under batch ID ``load``. Rerunning a completed load is a no-op.

        Only keys with a newer version are written, each with its ``change`` type: insert, update or delete.
        """
        self.quarantine.append(rejected_facts(raw_facts), load)
        if not self.table.has(load):
            with cached(
                filter_valid_facts(prepare_facts(raw_facts)).select(
                    *FACT_KEY, "landed_at", "value"
                )
            ) as facts:
                self.table.upsert(self._changes(facts, load), load, dealt=True)

    def read(self) -> DataFrame:
        return self._present().select(
            *SERIES_KEYS,
            format_timestamp("fact_time").alias("rawtime"),
            "value",
            "landed_at",
        )

    def facts(self) -> DataFrame:
        """Return the current rows as typed facts for building features."""
        return self._present().select(
            *SERIES_KEYS,
            "value",
            parse_number(F.col("value")).alias("value_num"),
            "fact_time",
        )

    def _present(self) -> DataFrame:
        return self.table.read().filter(F.col("change") != "delete")

    def _changes(self, facts: DataFrame, load: int) -> DataFrame:
        """Return the inserts, updates and deletes for a load.

        A version is stored only if it supersedes all earlier ones, so the maximum stored version is the current one.
        """
        conditions = {"winner": ~F.col("is_stored"), "holder": F.col("is_stored")}
        aggregations = (
            F.max(F.when(condition, _version_struct())).alias(name)
            for name, condition in conditions.items()
        )
        latest_versions = self.table.grouped_with_stored(
            facts, FACT_KEY, load, *aggregations
        )

        incoming = F.col("winner")
        existing = F.col("holder")
        change_type = (
            F.when(incoming.value == self.tombstone, "delete")
            .when(existing.isNull() | (existing.value == self.tombstone), "insert")
            .otherwise("update")
        )
        return latest_versions.filter(existing.isNull() | (incoming > existing)).select(
            *FACT_KEY, "winner.*", change_type.alias("change")
        )


def build_fact_history(facts: DataFrame, tombstone: str = "NA") -> DataFrame:
    """Build the SCD Type 2 history of typed facts, with each version valid from ``known_at`` to ``known_until``.

    Features built on this history see the ``FactStore`` as of each label time: a correction or deletion takes effect
    only once it has landed. Redelivered rows are deduplicated before each key's versions are ordered.
    """
    grouped = filter_valid_facts(facts).groupBy(
        *FACT_KEY, F.col("landed_at").alias("known_at")
    )
    replaced_at = F.lead("known_at").over(
        Window.partitionBy(*FACT_KEY).orderBy("known_at")
    )
    versions = grouped.agg(F.max("value").alias("value")).withColumn(
        "known_until", replaced_at
    )
    return versions.filter(~F.col("value").eqNullSafe(tombstone)).withColumn(
        "value_num", parse_number(F.col("value"))
    )


def _version_struct() -> Column:
    return F.struct("landed_at", "value")
