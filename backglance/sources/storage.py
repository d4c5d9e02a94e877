"""Storage utilities for output and intermediate tables.

This module never deletes data. Replaced outputs are backed up to a sibling ``_replaced`` directory, where they remain
available for rollback until their owner removes them.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backglance.sources.location import Location

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="backglance-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's files."""
    run_dir = f"{get_shared_dir(spark)}/{prefix}-{generate_unique_name()}"
    log.info("this run writes to %s", run_dir)
    return run_dir


def generate_unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and reads it without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame with ``write_files`` and read it back."""
    write_files(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_files(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as Parquet, replacing any previous output, complete or partial.

    The previous output stays readable until the new one is complete, so an interrupted run loses no data. A path
    containing unrelated files is rejected, so that a misconfigured path cannot replace other data.
    """
    spark = rows.sparkSession
    target = Location(spark, path)
    dir_prefixes = tuple(f"{name}=" for name in partition_by)
    writer = rows.write.partitionBy(*partition_by)
    unexpected = [
        name
        for name in target.names()
        if not _is_table_file(name) and not name.startswith(dir_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]!r}, which is no part of an earlier output"
        )
    if target.exists():
        staged = target.sibling(f"_staging/{generate_unique_name()}")
        writer.parquet(staged.url)
        commit_staged_path(staged, target)
        spark.catalog.refreshByPath(path)
    else:
        writer.parquet(path)
    mark_complete(spark, path)


def write_json(spark: SparkSession, content: Mapping, path: str) -> Location:
    """Write or replace a small JSON document, such as a model. Readers never see a partial write."""
    target = Location(spark, path)
    if target.names() not in ([], [target.name]):
        raise FileExistsError(f"{path} is a folder")
    staged = target.sibling(f"_staging/{generate_unique_name()}")
    staged.write_text(json.dumps(content, indent=1))
    commit_staged_path(staged, target)
    return target


def commit_staged_path(staged: Location, target: Location) -> None:
    """Move a staged file or directory to ``target``, backing up any existing output under ``_replaced``."""
    if target.exists():
        backup = target.sibling(f"_replaced/{target.name}/{generate_unique_name()}")
        target.move_to(backup)
        log.info("the earlier %s is kept as %s", target.url, backup.url)
    staged.move_to(target)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Check for the ``_SUCCESS`` marker, which is written only after every write task has committed."""
    return Location(spark, f"{path}/{SUCCESS_MARKER}").exists()


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write ``_SUCCESS`` if missing. Spark omits it in partition directories and on clusters that disable it."""
    if not is_complete(spark, path):
        Location(spark, f"{path}/{SUCCESS_MARKER}").write_text("")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``. Fails if the write did not complete."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no finished output")
    return spark.read.parquet(path)


def _is_table_file(name: str) -> bool:
    """Return whether ``name`` is a Parquet part file, or a marker or staging directory that Spark readers ignore."""
    return (name.startswith("part-") and name.endswith(".parquet")) or name.startswith(
        ("_", ".spark-staging-")
    )
