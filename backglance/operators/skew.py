"""Detect skewed (heavy) keys that are too large for one task, so operators can process them with a separate plan.

An operator's two plans produce the same result; the thresholds below only determine which is cheaper. They can be
overridden per session with ``spark.conf.set``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from backglance.functions.columns import block_filter_pushdown
from backglance.sources.storage import checkpoint

# A key is skewed above this row count. An entity is also skewed above this many label-fact pairs, in total or per
# row; the per-row threshold is where the pairwise join starts to cost more than the plan that avoids it.
MAX_ROWS = "spark.backglance.skew.maxRows"
MAX_PAIRS = "spark.backglance.skew.maxPairs"
MAX_PAIRS_PER_ROW = "spark.backglance.skew.maxPairsPerRow"
# Target rows per task when a skewed key is split into equal-sized bands.
BAND_ROWS = "spark.backglance.skew.bandRows"
# Target work per task: rows to sort or group, and label-fact-window combinations to evaluate.
TASK_ROWS = "spark.backglance.task.rows"
TASK_PAIRS = "spark.backglance.task.pairs"
# Maximum number of rows the library broadcasts. Each row has a few numeric fields and no strings.
BROADCAST_ROWS = "spark.backglance.broadcast.maxRows"
DEFAULTS = {
    MAX_ROWS: 100_000,
    MAX_PAIRS: 4_000_000,
    MAX_PAIRS_PER_ROW: 200,
    BAND_ROWS: 500_000,
    TASK_ROWS: 500_000,
    TASK_PAIRS: 8_000_000,
    BROADCAST_ROWS: 500_000,
}

# Maximum number of skewed keys, largest first, to collect to the driver and inline in filters. Each remaining key
# then accounts for less than 1/20,000 of the work.
MOST_HEAVY_KEYS = 20_000

# Must be a power of two, because the salt is taken from the low bits of a hash.
NUM_SALTS = 64


@dataclass(frozen=True)
class SkewedKeys:
    """Skewed keys, identified by hash. A hash collision only routes a non-skewed key to the skew-handling plan.

    ``unlisted`` holds the ``heavy_code`` of additional skewed keys when there are too many to inline. Joining to it
    is safe, because the keys that could skew that join are the ones listed in ``hashes``.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...]
    unlisted: DataFrame | None = None

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def heavy(self, df: DataFrame) -> DataFrame:
        listed_rows = df.filter(self.is_listed())
        return (
            listed_rows
            if self.unlisted is None
            else listed_rows.union(self._join_unlisted(df, "semi"))
        )

    def light(self, df: DataFrame) -> DataFrame:
        if self.unlisted is not None:
            return self._join_unlisted(df, "anti")
        return df.filter(~self.is_listed()) if self else df

    def marked(self, df: DataFrame) -> DataFrame:
        """Add an ``is_heavy`` column that flags rows with a skewed key."""
        if self.unlisted is None:
            return df.withColumn("is_heavy", self.is_listed())
        skewed_rows = self.heavy(df).withColumn("is_heavy", F.lit(True))
        return skewed_rows.union(self.light(df).withColumn("is_heavy", F.lit(False)))

    def is_listed(self) -> Column:
        # Build a SQL expression, because ``isin`` would make one JVM call for each of thousands of hashes.
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return (
            F.expr(f"xxhash64({', '.join(self.columns)}) in ({hash_literals})")
            if self
            else F.lit(False)
        )

    def _join_unlisted(self, df: DataFrame, how: str) -> DataFrame:
        return df.filter(~self.is_listed()).join(
            self.unlisted, F.xxhash64(*self.columns) == F.col("heavy_code"), how
        )


@dataclass(frozen=True)
class Workload:
    """Work estimate for a set of entities: total label and fact ``rows``, and total same-entity label-fact ``pairs``."""

    rows: int
    pairs: float


def get_int_setting(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(DEFAULTS[name])))


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Find groups above the row threshold. Runs one job, which reads only the keys and shuffles their counts."""
    group_counts = df.groupBy(F.xxhash64(*keys).alias("code")).agg(
        F.count("*").alias("weight")
    )
    skewed_groups = group_counts.filter(F.col("weight") > get_int_setting(df, MAX_ROWS))
    return _build_skewed_keys(
        keys,
        skewed_groups.orderBy(F.desc("weight"), "code").take(MOST_HEAVY_KEYS),
        skewed_groups,
    )


def find_skewed_entities(points: DataFrame, facts: DataFrame) -> SkewedKeys:
    """Find entities with too many rows or too many label-fact pairs. Runs one job."""
    return profile_entity_skew(points, facts)[0]


def profile_entity_skew(
    points: DataFrame, facts: DataFrame
) -> tuple[SkewedKeys, DataFrame, Workload, Workload]:
    """Return the skewed entities, the facts to shuffle, and the workloads of non-skewed and listed skewed entities.

    If most facts belong to unlabelled entities and the set of labelled entities is small enough to broadcast, the
    facts are filtered to the labelled entities.
    """
    entity_hash = F.xxhash64("entity").alias("code")
    combined = points.select(entity_hash, F.lit(1.0).alias("is_point")).union(
        facts.select(entity_hash, F.lit(0.0))
    )
    n_rows = F.col("n_rows")
    n_points = F.col("n_points")
    n_pairs = n_points * (n_rows - n_points)
    max_pairs = F.least(
        F.lit(get_int_setting(facts, MAX_PAIRS)),
        n_rows * get_int_setting(facts, MAX_PAIRS_PER_ROW),
    )
    is_skewed = (n_rows > get_int_setting(facts, MAX_ROWS)) | (n_pairs > max_pairs)
    entity_counts = combined.groupBy("code").agg(
        F.count("*").alias("n_rows"), F.sum("is_point").alias("n_points")
    )

    # Aggregate all non-skewed entities into a single row with a null ``code``.
    profile = entity_counts.groupBy(F.when(is_skewed, F.col("code")).alias("code")).agg(
        F.sum(n_pairs + n_rows).alias("weight"),
        F.sum(n_rows).alias("size"),
        F.count_if(n_points > 0).alias("n_labelled"),
        F.sum(F.when(n_points > 0, -n_rows).otherwise(n_rows)).alias("idle_surplus"),
    )
    profile_rows = profile.orderBy(F.isnotnull("code"), F.desc("weight"), "code").take(
        MOST_HEAVY_KEYS + 1
    )
    skewed_keys = _build_skewed_keys(
        ["entity"],
        [row for row in profile_rows if row.code is not None],
        entity_counts.filter(is_skewed),
    )
    can_broadcast = skewed_keys.unlisted is None and sum(
        row.n_labelled for row in profile_rows
    ) <= get_int_setting(facts, BROADCAST_ROWS)
    if can_broadcast and sum(row.idle_surplus for row in profile_rows) > 0:
        labelled_hashes = F.broadcast(
            points.select(F.xxhash64("entity").alias("labelled_code")).distinct()
        )
        facts = facts.join(
            labelled_hashes, F.xxhash64("entity") == F.col("labelled_code"), "semi"
        )
    non_skewed_workload = _workload([row for row in profile_rows if row.code is None])
    return (
        skewed_keys,
        facts,
        non_skewed_workload,
        _workload([row for row in profile_rows if row.code is not None]),
    )


def estimate_num_tasks(df: DataFrame, n_rows: float, n_pairs: float = 0) -> int:
    """Estimate how many tasks are needed to stay within the session's per-task row and pair limits."""
    return max(
        1,
        math.ceil(n_rows / get_int_setting(df, TASK_ROWS)),
        math.ceil(n_pairs / get_int_setting(df, TASK_PAIRS)),
    )


def repartition_for_tasks(df: DataFrame, n_tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions.

    For at most one task per core, adaptive query execution (AQE) chooses the partition count instead.
    """
    is_small = n_tasks <= min(
        df.sparkSession.sparkContext.defaultParallelism, _get_shuffle_partitions(df)
    )
    return df.repartition(*keys) if is_small else df.repartition(n_tasks, *keys)


def repartition_fixed_width(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, ahead of a step that fans out or is expensive per row.

    The partition count is fixed because AQE would use the current data size and coalesce to too few partitions.
    """
    return df.repartition(_get_shuffle_partitions(df), *keys)


def salted_join(points: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join distinct points of skewed entities to a lookup with a few rows per key, using ``NUM_SALTS`` salts per key.

    The hint stops Spark from broadcasting the points, which would produce all of a key's output in a single task.
    """
    salted = repartition_fixed_width(
        points.select("*", _salt(F.lit(NUM_SALTS))), *keys, "salt"
    )
    replicated = lookup.select("*", _explode_salts(F.lit(NUM_SALTS)))
    return salted.join(replicated.hint("shuffle_hash"), [*keys, "salt"]).drop("salt")


def join_to_aggregate(
    df: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` in a way that lets AQE split a hot key.

    Skew join optimisation requires both sides to come directly from a shuffle, so the aggregate's existing
    partitioning is hidden from the planner.
    """
    return df.join(block_filter_pushdown(aggregated, key), key, how)


def join_entity_lookup(
    points: DataFrame, lookup: DataFrame, skewed_keys: SkewedKeys
) -> DataFrame:
    """Left join points to a lookup with one row per entity, salting only the skewed entities."""
    n_salts = F.when(F.col("is_heavy"), NUM_SALTS).otherwise(1)
    replicated = (
        skewed_keys.marked(lookup).select("*", _explode_salts(n_salts)).drop("is_heavy")
    )
    salted = skewed_keys.marked(points).select("*", _salt(n_salts)).drop("is_heavy")
    return salted.join(replicated, ["entity", "salt"], "left").drop("salt")


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Materialise fixed-width rows once and mark them for broadcast, or return None if they exceed the row limit."""
    max_rows = get_int_setting(df, BROADCAST_ROWS)
    arrow_table = df.limit(max_rows + 1).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
        if len(arrow_table) <= max_rows
        else None
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before AQE coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _workload(profile_rows: Sequence[Row]) -> Workload:
    return Workload(
        sum(row.size for row in profile_rows),
        sum(row.weight - row.size for row in profile_rows),
    )


def _salt(n_salts: Column) -> Column:
    return F.hash("label_time").bitwiseAND(n_salts - 1).alias("salt")


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt")


def _build_skewed_keys(
    keys: Sequence[str], top_skewed: Sequence[Row], all_skewed: DataFrame
) -> SkewedKeys:
    limit_reached = len(top_skewed) >= MOST_HEAVY_KEYS
    unlisted = (
        checkpoint(all_skewed.select(F.col("code").alias("heavy_code")))
        if limit_reached
        else None
    )
    return SkewedKeys(tuple(keys), tuple(row.code for row in top_skewed), unlisted)
