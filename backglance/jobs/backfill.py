"""Backfill features for all entities over a series of historical dates."""

from collections.abc import Iterable
from datetime import date, datetime, time
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backglance.functions.columns import quote_identifier
from backglance.operators.cutoffs import features_at
from backglance.plans.features import FeaturePlan
from backglance.sources.location import Location
from backglance.sources.storage import (
    is_complete,
    mark_complete,
    commit_staged_path,
    generate_unique_name,
)


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month, from the month of ``start`` through the month of ``end``."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


class Backfill:
    """A Parquet table partitioned by ``as_of``, with one row per entity that has any fact before that date.

    Partitions are staged, then marked complete and moved into the table one at a time. A restart therefore skips
    completed dates and recomputes partially written ones.
    """

    def __init__(self, spark: SparkSession, path: str, plan: FeaturePlan):
        self.spark = spark
        self.path = path
        self.plan = plan
        self._schema: StructType | None = None

    def has(self, day: date) -> bool:
        return is_complete(self.spark, _partition_path(self.path, day))

    def fill(
        self, facts: DataFrame, dates: Iterable[date], dates_per_pass: int = 24
    ) -> list[date]:
        """Backfill the missing partitions, several per scan of the facts, and return their dates."""
        missing_dates = sorted(day for day in set(dates) if not self.has(day))
        for batch in batched(missing_dates, dates_per_pass):
            self.rewrite(facts, batch)
        return missing_dates

    def rewrite(self, facts: DataFrame, dates: Iterable[date]) -> None:
        """Recompute and overwrite only the partitions for the given dates."""
        days = sorted(set(dates))
        staging_dir = f"{self.path}/_staging/{generate_unique_name()}"
        matrix = features_at(
            (datetime.combine(day, time()) for day in days), facts, self.plan
        )
        output_df = matrix.withColumn("as_of", F.to_date("label_time")).drop(
            "label_time"
        )
        output_df.hint("rebalance", "as_of").write.partitionBy("as_of").parquet(
            staging_dir
        )
        self._schema = output_df.schema
        for day in days:
            staged_path = _partition_path(staging_dir, day)
            target_path = _partition_path(self.path, day)
            mark_complete(self.spark, staged_path)
            commit_staged_path(
                Location(self.spark, staged_path), Location(self.spark, target_path)
            )
        self.spark.catalog.refreshByPath(self.path)

    def read(self) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(self.path).select(
            "entity", "as_of", *map(quote_identifier, self.plan.names)
        )


def _partition_path(table_path: str, day: date) -> str:
    return f"{table_path}/as_of={day}"
