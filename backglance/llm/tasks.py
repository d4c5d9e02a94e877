"""Spark helpers shared by the corpus operators: NumPy processing in size-bounded blocks, and materialization."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import backglance
from backglance.operators.skew import BROADCAST_ROWS, get_int_setting
from backglance.sources.location import Location
from backglance.sources.storage import new_run_dir

# Texts are processed in blocks of about this size, regardless of Spark's batch size. A text is never split.
BLOCK_BYTES = 1 << 20

_TEXT_TYPES = pa.string(), pa.large_string(), pa.binary(), pa.large_binary()
_contexts_with_package: WeakSet = WeakSet()
# Objects that a Python worker has cached with ``get_or_build_cached``, for its previous and current tasks.
_previous_task_cache: dict = {}
_current_task_cache: dict = {}


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).where("doc_id IS NOT NULL")


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, so that it can be decoded safely."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def materialize(rows: DataFrame, step_name: str) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and read them back, to compute once and survive executor loss."""
    path = new_run_dir(rows.sparkSession, step_name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small. Otherwise its join shuffles."""
    return F.broadcast(df) if df.count() <= get_int_setting(df, BROADCAST_ROWS) else df


def exclude_doc_ids(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``unwanted`` on ``doc_id``, leaving the remaining rows unchanged."""
    excluded_ids = broadcast_if_small(
        materialize(unwanted.select("doc_id"), "unwanted")
    )
    return docs.join(excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "anti")


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``BLOCK_BYTES`` of string and binary data, preserving row order."""
    for batch in batches:
        text_columns = (
            column for column in batch.columns if column.type in _TEXT_TYPES
        )
        row_sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy() for column in text_columns
        )
        block_starts = np.flatnonzero(
            np.diff(row_sizes.cumsum() // BLOCK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield lists of columns, as arrays or Python lists."""
    _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def get_or_build_cached[T](factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached on the worker until a ``map_partitions`` task finishes without using it."""
    key = factory, args
    if key not in _current_task_cache:
        _current_task_cache[key] = (
            _previous_task_cache[key] if key in _previous_task_cache else factory(*args)
        )
    return _current_task_cache[key]


def map_blocks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each block of a DataFrame with text columns. It must return a list of columns."""
    return map_partitions(rows, lambda batches: map(func, blocks(batches)), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. It must return a list of columns, and the caller must bound the group size."""
    _ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _to_record_batch(func(pa.concat_batches(group.to_batches())), arrow_schema)
        )

    return rows.groupBy(*keys).applyInArrow(process_group, schema)


def score_texts(spark: SparkSession, score: Callable[[pa.Array], np.ndarray]) -> Column:
    """Score ``text`` block by block in an Arrow UDF. All other columns stay in the JVM."""
    _ship_package(spark)

    def run(texts: pa.Array) -> pa.Array:
        scores = [
            score(block["text"]) for block in blocks([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return F.arrow_udf(run, "double")(F.col("text").cast("string"))


def numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def rows_to_columns(rows: Iterable[Sequence]) -> list[list]:
    """Transpose rows into the list of columns that the ``map_*`` helpers expect."""
    return [list(column) for column in zip(*rows)]


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns) or [[] for _ in arrow_schema], schema=arrow_schema
    )


def _release_memory() -> None:
    """Release memory to the OS. Workers live as long as their executor and would otherwise stay at peak usage."""
    _previous_task_cache.clear()
    _previous_task_cache.update(_current_task_cache)
    _current_task_cache.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, so that it need not be installed there."""
    sc = spark.sparkContext
    package_dir = Path(backglance.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, f"{new_run_dir(spark, 'source')}.zip")
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(target.url)
    _contexts_with_package.add(sc)
