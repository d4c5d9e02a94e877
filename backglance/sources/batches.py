"""Parquet tables written in numbered batches, so that incremental jobs are idempotent.

Each batch is a ``batch=<n>`` directory that is committed once it is marked complete. Rewriting a committed batch is a
no-op, and an uncommitted batch is invisible until it is rewritten. This gives exactly-once results from at-least-once
``foreachBatch`` calls or scheduler retries. Concurrent writers are not supported.

Tables used for lookups are also partitioned, by month or by key bucket. A lookup reads only the relevant partitions
and shuffles only the stored rows with matching keys.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backglance.functions.columns import quote_identifier
from backglance.functions.times import format_month
from backglance.operators.skew import (
    BROADCAST_ROWS,
    repartition_for_tasks,
    get_int_setting,
    estimate_num_tasks,
)
from backglance.sources.location import Location
from backglance.sources.storage import (
    cached,
    is_complete,
    create_small_dataframe,
    write_files,
    write_json,
)

ENTITY_BUCKETS = 8
# With this many keys per 64-bit word, the Bloom filter has a false positive rate of about 4%.
BLOOM_KEYS_PER_WORD = 8
BLOOM_FALSE_POSITIVE_RATE = 0.04
# Minimum row count that justifies a separate task and output file.
MIN_TASK_ROWS = 20_000


def partition_by_entity(n_buckets: int = ENTITY_BUCKETS) -> Column:
    """Partition by entity hash. The number of buckets must not change over the lifetime of a table."""
    return F.concat(F.lit("b"), F.pmod(F.xxhash64("entity"), F.lit(n_buckets)))


def partition_by_month(time: str, n_buckets: int = 1) -> Column:
    """Partition by month and entity bucket. Omitting the century caps the partitions that bad timestamps can create."""
    return F.concat_ws(
        "-", F.substring(format_month(time), 3, 5), partition_by_entity(n_buckets)
    )


class BatchTable:
    """An append-only table of numbered batches."""

    _FOLDERS: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._finished: set[int] = set()

    def has(self, batch_id: int) -> bool:
        if batch_id not in self._finished and is_complete(
            self.spark, self._folder(batch_id)
        ):
            self._finished.add(batch_id)
        return batch_id in self._finished

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = Location(self.spark, self.path).names()
        batch_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        return [
            batch_id
            for batch_id in batch_ids
            if (before is None or batch_id < before) and self.has(batch_id)
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int) -> None:
        if self.has(batch_id):
            return
        if not self._schema_file().exists():
            write_json(
                self.spark,
                df.drop(*self._FOLDERS).schema.toNullable().jsonValue(),
                self._schema_file().url,
            )
        write_files(df, self._folder(batch_id), self._FOLDERS)

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read all committed batches, or only those with an ID below ``before``. Return None if there are none."""
        batch_ids = self.batches(before)
        return (
            self._read_folders(map(self._folder, batch_ids)).drop("batch")
            if batch_ids
            else None
        )

    def last(self, before: int | None = None) -> DataFrame | None:
        """Read the latest committed batch, with an ID below ``before`` if given. Return None if there is none."""
        batch_ids = self.batches(before)
        return (
            self._read_folders([self._folder(batch_ids[-1])]).drop("batch")
            if batch_ids
            else None
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _schema_file(self) -> Location:
        """Locate the schema file, needed because an empty partitioned batch has no Parquet file to infer it from."""
        return Location(self.spark, f"{self.path}/_schema.json")

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(self._schema_file().read_text()))
        paths = list(folders)
        if not paths:
            return create_small_dataframe(
                self.spark, [], schema.add("batch", "integer").toDDL()
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop(*self._FOLDERS)
        )


class PartitionedTable(BatchTable):
    """A table whose batches are partitioned by ``partition``, which must be a low-cardinality string expression."""

    _FOLDERS = ("whole", "part")

    def __init__(self, spark: SparkSession, path: str, partition: Column):
        super().__init__(spark, path)
        self.partition = partition
        self._listings: dict[str, list[str]] = {}

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        whole: Sequence[str] = (),
        dealt: bool = False,
    ) -> None:
        """Append a batch. In the partitions listed in ``whole``, its rows supersede all earlier rows.

        Set ``dealt`` to skip the shuffle when ``df`` is already distributed by partition, as the output of
        ``grouped_with_stored`` is.
        """
        partitioned = df.withColumn("part", self.partition)
        if not dealt:
            partitioned = partitioned.hint("rebalance", "part")
        super().append(
            partitioned.withColumn("whole", F.col("part").isin(*whole)), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame | None:
        if not self.batches(before):
            return None
        part_paths = self._pieces(before)
        return self._current(self._read_pieces(part_paths), part_paths)

    def near(self, df: DataFrame, keys: Sequence[str], before: int) -> DataFrame | None:
        """Return the stored rows in the partitions of ``df`` whose hash of ``keys`` matches a row of ``df``.

        Return None if there is no earlier batch. ``df`` is evaluated twice, so cache it if it is expensive.
        """
        if not self.batches(before):
            return None
        key_counts = self._key_counts(df, keys)
        part_paths = {
            part: folders
            for part, folders in self._pieces(before).items()
            if part in key_counts
        }
        key_hash = F.xxhash64(*map(quote_identifier, keys))
        lookup_hashes = df.select(key_hash.alias("_wanted")).distinct()
        if sum(key_counts.values()) <= get_int_setting(df, BROADCAST_ROWS):
            lookup_hashes = F.broadcast(lookup_hashes)
        return self._current(
            self._read_pieces(part_paths).join(
                lookup_hashes, key_hash == F.col("_wanted"), "semi"
            ),
            part_paths,
        )

    def unseen(self, df: DataFrame, keys: Sequence[str], before: int) -> DataFrame:
        """Return rows whose keys are in no earlier batch (null-safe). The keys must determine the partition."""
        stored = self.near(df, keys, before)
        key = F.struct(*map(quote_identifier, keys))
        return (
            df
            if stored is None
            else df.join(
                stored.select(key.alias("_seen")), key == F.col("_seen"), "anti"
            )
        )

    def grouped_with_stored(
        self, df: DataFrame, keys: Sequence[str], before: int, *agg_exprs: Column
    ) -> DataFrame:
        """Aggregate ``df`` by key together with all stored versions of each key, which are flagged by ``is_stored``.

        The result also includes some stored keys that are not in ``df``. The keys must determine the partition. A
        single shuffle gives each task a bounded slice of one or a few partitions. ``df`` is evaluated three times, so
        cache it if it is expensive.
        """
        sizes = self._row_counts(df)
        combined = df.withColumn("is_stored", F.lit(False))
        if part_paths := {
            part: folders
            for part, folders in self._pieces(before).items()
            if part in sizes
        }:
            stored_sizes = self._row_counts(self._read_pieces(part_paths))
            bloom_parts = _select_bloom_partitions(
                sizes,
                stored_sizes,
                get_int_setting(df, BROADCAST_ROWS) * BLOOM_KEYS_PER_WORD,
            )
            stored = self._read_pieces(
                {
                    part: folders
                    for part, folders in part_paths.items()
                    if part not in bloom_parts
                }
            )
            if bloom_parts:
                lookup_df = df.filter(self.partition.isin(bloom_parts))
                n_keys = sum(sizes[part] for part in bloom_parts)
                candidates = self._read_pieces(
                    {part: part_paths[part] for part in bloom_parts}
                )
                stored = stored.unionByName(
                    _apply_bloom_filter(candidates, lookup_df, keys, n_keys)
                )
            combined = combined.unionByName(
                stored.select(
                    *map(quote_identifier, df.columns), F.lit(True).alias("is_stored")
                )
            )
            for part, size in stored_sizes.items():
                sizes[part] += (
                    sizes[part] + int(size * BLOOM_FALSE_POSITIVE_RATE)
                    if part in bloom_parts
                    else size
                )
        return (
            self._deal(combined, keys, sizes)
            .groupBy(*map(quote_identifier, keys), "_task")
            .agg(*agg_exprs)
            .drop("_task")
        )

    def _deal(
        self, df: DataFrame, keys: Sequence[str], sizes: Mapping[str, int]
    ) -> DataFrame:
        """Repartition ``df`` into evenly sized tasks, identified by ``_task``.

        Table partitions get consecutive offset ranges according to their sizes. Each key hashes to an offset in its
        partition's range, and the overall range is split evenly across tasks.
        """
        total = sum(sizes.values())
        n_tasks = max(
            estimate_num_tasks(df, total),
            min(total // MIN_TASK_ROWS, self.spark.sparkContext.defaultParallelism),
        )
        bounds = zip(sizes, accumulate(sizes.values(), initial=0), sizes.values())
        bounds_df = F.broadcast(
            create_small_dataframe(
                self.spark, bounds, "_part string, _first bigint, _size bigint"
            )
        )
        offset = F.col("_first") + F.pmod(
            F.xxhash64(*map(quote_identifier, keys)), F.col("_size")
        )
        task_id = F.zeroifnull((offset * n_tasks / max(total, 1)).cast("int")).alias(
            "_task"
        )
        with_task_id = df.join(
            bounds_df, self.partition == F.col("_part"), "left"
        ).select(*map(quote_identifier, df.columns), task_id)
        return with_task_id.repartitionById(n_tasks, F.col("_task"))

    def _row_counts(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self.partition).count().collect())

    def _key_counts(self, df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
        """Return the approximate distinct key count of ``df`` per table partition."""
        return dict(
            df.groupBy(self.partition)
            .agg(F.approx_count_distinct(F.xxhash64(*map(quote_identifier, keys))))
            .collect()
        )

    def _pieces(self, before: int | None) -> dict[str, list[str]]:
        """Map each partition to its active directories. Committed batches are immutable, so listings are cached."""
        part_paths = defaultdict(list)
        for batch_id in self.batches(before):
            for whole in ("true", "false"):
                parent = f"{self._folder(batch_id)}/whole={whole}"
                if parent not in self._listings:
                    self._listings[parent] = Location(self.spark, parent).names()
                for name in self._listings[parent]:
                    folders = part_paths[unquote(name.removeprefix("part="))]
                    if whole == "true":
                        folders.clear()
                    folders.append(f"{parent}/{name}")
        return part_paths

    def _read_pieces(self, part_paths: dict[str, list[str]]) -> DataFrame:
        return self._read_folders(
            folder for folders in part_paths.values() for folder in folders
        )

    def _current(
        self, versions: DataFrame, part_paths: dict[str, list[str]]
    ) -> DataFrame:
        return versions.drop("batch")


class KeyedTable(PartitionedTable):
    """A merge-on-read table: each batch stores the changed rows, and reads return the latest version of each key.

    The keys must determine the partition. A partition that has reached ``most_pieces`` directories is compacted by the
    next batch that writes to it, which limits read amplification without rewriting unchanged partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition: Column,
        most_pieces: int = 16,
    ):
        super().__init__(spark, path, partition)
        self.keys = list(keys)
        self.most_pieces = most_pieces

    def upsert(self, df: DataFrame, batch_id: int, dealt: bool = False) -> None:
        """Upsert ``df``, which must have at most one row per key.

        Batches must be written in ascending order, otherwise a compaction could hide one.
        """
        if self.has(batch_id):
            return
        if batch_id < self.next_batch():
            raise ValueError(
                f"batch {batch_id} comes too late: {self.path} already holds a later one"
            )
        fragmented = {
            part: folders
            for part, folders in self._pieces(batch_id).items()
            if len(folders) >= self.most_pieces
        }
        if not fragmented:
            self.append(df, batch_id, dealt=dealt)
            return
        with cached(df):
            to_compact = {
                part: fragmented[part]
                for part in self._key_counts(df, self.keys)
                if part in fragmented
            }
            versions = df.withColumn("batch", F.lit(batch_id)).unionByName(
                self._read_pieces(to_compact)
            )
            self.append(self._newest(versions), batch_id, whole=list(to_compact))

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version of each key.

        Rows in each partition's largest (base) directory are shuffled only if their key may also be in another
        (delta) directory.
        """
        part_paths = self._pieces(before)
        if all(len(folders) == 1 for folders in part_paths.values()):
            return super().read(before)
        versions = self._read_pieces(part_paths)
        sizes = sorted(
            versions.groupBy(self.partition, "batch").count().collect(),
            key=lambda row: row["count"],
        )
        largest = {
            part: (f"{self._folder(batch_id)}/", size) for part, batch_id, size in sizes
        }
        n_rows = sum(size for _, _, size in sizes)
        n_delta_rows = n_rows - sum(size for _, size in largest.values())
        if (
            not 0
            < n_delta_rows
            <= get_int_setting(versions, BROADCAST_ROWS) * BLOOM_KEYS_PER_WORD
        ):
            return self._newest(
                repartition_for_tasks(
                    versions,
                    estimate_num_tasks(versions, n_rows),
                    *map(quote_identifier, self.keys),
                )
            )
        base_paths = {
            folder
            for part, (prefix, _) in largest.items()
            for folder in part_paths[part]
            if folder.startswith(prefix)
        }
        base_df = self._read_folders(sorted(base_paths))
        delta_df = self._read_folders(
            folder
            for folders in part_paths.values()
            for folder in folders
            if folder not in base_paths
        )
        candidates, unmatched = (
            _apply_bloom_filter(base_df, delta_df, self.keys, n_delta_rows, how)
            for how in ("semi", "anti")
        )
        return unmatched.drop("batch").unionByName(
            self._newest(candidates.unionByName(delta_df))
        )

    def _current(
        self, versions: DataFrame, part_paths: dict[str, list[str]]
    ) -> DataFrame:
        needs_dedup = any(len(folders) > 1 for folders in part_paths.values())
        return self._newest(versions) if needs_dedup else versions.drop("batch")

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*map(quote_identifier, self.keys)).orderBy(
                F.desc("batch")
            )
        )
        return (
            versions.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age", "batch")
        )


def _select_bloom_partitions(
    new_sizes: Mapping[str, int], stored_sizes: Mapping[str, int], max_keys: int
) -> list[str]:
    """Select partitions with the lowest new-to-stored row ratio (e.g. late facts), up to a Bloom filter's capacity."""
    parts = sorted(
        (part for part in stored_sizes if 2 * new_sizes[part] < stored_sizes[part]),
        key=lambda part: new_sizes[part] / stored_sizes[part],
    )
    return [
        part
        for part, n_keys in zip(parts, accumulate(new_sizes[part] for part in parts))
        if n_keys <= max_keys
    ]


def _apply_bloom_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_keys: int,
    how: str = "semi",
) -> DataFrame:
    """Filter ``df``, without shuffling it, by a broadcast Bloom filter of the keys in ``lookup_df``.

    A semi join keeps all matching rows plus a few false positives. Each key sets three bits of one word.
    """
    key_hash = F.xxhash64(*map(quote_identifier, keys))
    word_index = F.pmod(
        F.shiftright(key_hash, 18), F.lit(math.ceil(n_keys / BLOOM_KEYS_PER_WORD))
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = F.broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return df.join(
        bloom_filter,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        how,
    )
