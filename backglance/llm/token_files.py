"""Store a corpus as token ids in grammar-compressed shards that support random access.

The output directory contains two Parquet tables. ``shards`` has one row per run of whole documents, with their ids
and lengths and the four arrays of the shard's ``Grammar``. ``parts`` has one row per write task, with the corpus
offset of its first token. It is written last, so the output of an interrupted write cannot be read by mistake.
"""

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backglance.llm.encoding import Encoder, build_encoder
from backglance.llm.grammar import Grammar
from backglance.llm.tasks import (
    broadcast_if_small,
    blocks,
    map_partitions,
    numbers,
    get_or_build_cached,
    valid_utf8_text,
)
from backglance.llm.words import Ragged, prefix_sums

SHARD_TOKENS = 500_000

_GRAMMAR_COLUMNS = ("alphabet", "rules", "rule_lengths", "sequence")
_SHARD_SCHEMA = """part int, offset bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>,
    doc_lengths array<bigint>, alphabet binary, rules binary, rule_lengths binary, sequence binary"""
_PART_SCHEMA = "part int, part_start bigint"
# Rows are large, so the writer must check its buffered size after every row to keep row groups small.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class TokenFiles:
    """Reader and writer for a tokenized corpus in ``folder``, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize every row, append ``end_id``, and write the tokens in ``doc_id`` order. The directory must be new.

        A null or empty text is encoded as just ``end_id``. Rows with a null id come first. Rows with duplicate ids are
        all written, ordered by text. A shard ends at the first document boundary at or after ``shard_tokens`` tokens,
        so documents are never split. Empty input produces files with no shards. ``tokenizer_file`` is a local file in
        the format of the ``tokenizers`` library; executors do not need a copy.
        """
        tokenizer_json = self.spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text(encoding="utf-8")
        )
        partitioned_docs = docs.select(
            F.col("doc_id").cast("bigint"), "text"
        ).repartitionByRange("doc_id")
        sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")

        def compress_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            offset = 0
            for shard in _encode_shards(
                batches,
                get_or_build_cached(build_encoder, tokenizer_json.value),
                end_id,
                shard_tokens,
            ):
                token_ids = shard["ids"]
                doc_ids = shard["doc_id"].to_pylist()
                lengths, grammar = numbers(token_ids.value_lengths()), Grammar.of(
                    numbers(token_ids.flatten())
                )
                metadata = [
                    shard["part"][0].as_py(),
                    offset,
                    lengths.sum(),
                    doc_ids[0],
                    doc_ids[-1],
                    doc_ids,
                    lengths,
                ]
                yield [[value] for value in (*metadata, *grammar.to_bytes())]
                offset += lengths.sum()

        docs_with_part = sorted_docs.select(
            "doc_id", valid_utf8_text(), F.spark_partition_id().alias("part")
        )
        map_partitions(docs_with_part, compress_partition, _SHARD_SCHEMA).write.options(
            **_SMALL_ROW_GROUP_OPTIONS
        ).parquet(f"{self.folder}/shards")
        # There is only one row per write task, so an unpartitioned window is safe.
        part_sizes = (
            self._table("shards", _SHARD_SCHEMA)
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.folder}/parts"
        )

    def shards(self) -> DataFrame:
        """Read the shards, adding the corpus offset of each shard's first token as ``start``."""
        joined = self._table("shards", _SHARD_SCHEMA).join(
            broadcast_if_small(self._table("parts", _PART_SCHEMA)), "part"
        )
        return joined.withColumn("start", F.col("part_start") + F.col("offset")).drop(
            "part_start"
        )

    def documents(self, doc_id: int | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` per document. If ``doc_id`` is given, decode only that document."""
        shards = self.shards()
        if doc_id is not None:
            starts_at_or_before = F.col("first_doc_id").isNull() | (
                F.col("first_doc_id") <= doc_id
            )
            shards = shards.filter(
                starts_at_or_before
                & (F.col("last_doc_id") >= doc_id)
                & F.array_contains("doc_ids", doc_id)
            )

        def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return (
                [doc_ids, starts, token_ids.to_arrow()]
                for doc_ids, starts, token_ids in _decode_shards(batches, doc_id)
            )

        return map_partitions(
            shards, decode_documents, "doc_id bigint, start bigint, ids array<int>"
        )

    def span(self, start: int, end: int) -> DataFrame:
        """Read the tokens at corpus offsets ``[start, end)``, across documents, as ``start`` and ``ids`` per shard.

        Only the parts that overlap the range are read, and only the grammar rules that cover it are expanded. Offsets
        outside the corpus are ignored.
        """
        part_start = F.col("part_start")
        boundary_parts = (
            F.max(F.when(part_start <= offset, F.col("part")))
            for offset in (max(start, 0), end - 1)
        )
        first_part, last_part = (
            self._table("parts", _PART_SCHEMA).agg(*boundary_parts).first()
        )
        overlap_start = F.greatest("start", F.lit(start))
        overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
        shards = self.shards().filter(
            F.col("part").between(first_part, last_part) & (overlap_start < overlap_end)
        )

        def decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for shard, grammar in _iter_grammars(batches):
                token_ids = grammar.decode(
                    shard["first"] - shard["start"], shard["stop"] - shard["start"]
                )
                yield [[shard["first"]], [token_ids]]

        shard_ranges = shards.select(
            "start",
            overlap_start.alias("first"),
            overlap_end.alias("stop"),
            *_GRAMMAR_COLUMNS,
        )
        return map_partitions(
            shard_ranges, decode_ranges, "start bigint, ids array<int>"
        )

    def checksums(self) -> DataFrame:
        """Decode all documents to ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of little-endian 32-bit ids)."""

        def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for doc_ids, starts, token_ids in _decode_shards(batches):
                yield [
                    doc_ids,
                    starts,
                    token_ids.lengths,
                    list(map(zlib.crc32, token_ids)),
                ]

        return map_partitions(
            self.shards(),
            compute_checksums,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its token ``ids`` and regroup the rows into one batch per shard."""
    pending, remaining_tokens = [], shard_tokens
    for block in blocks(batches):
        encoded = encoder.encode(block["text"])
        terminated = Ragged(
            np.insert(encoded.values, encoded.bounds[1:], end_id),
            encoded.bounds + np.arange(len(encoded) + 1),
        )
        rows = block.drop_columns("text").append_column("ids", terminated.to_arrow())
        start_row = 0
        while (
            end_row := np.searchsorted(
                terminated.bounds,
                terminated.bounds[start_row] + max(remaining_tokens, 1),
            )
        ) <= len(rows):
            yield pa.concat_batches([*pending, rows[start_row:end_row]])
            pending = []
            remaining_tokens = shard_tokens
            start_row = end_row
        if start_row < len(rows):
            pending.append(rows[start_row:])
            remaining_tokens -= terminated.bounds[-1] - terminated.bounds[start_row]
    if pending:
        yield pa.concat_batches(pending)


def _iter_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    """Yield each shard's row and deserialized grammar, one at a time."""
    for shard in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        yield shard, Grammar.from_bytes(*(shard[name] for name in _GRAMMAR_COLUMNS))


def _decode_shards(
    batches: Iterator[pa.RecordBatch], doc_id: int | None = None
) -> Iterator[tuple[list, np.ndarray, Ragged]]:
    """Yield each shard's document ids, start offsets and token ids, optionally filtered to ``doc_id``."""
    for shard, grammar in _iter_grammars(batches):
        doc_ids = shard["doc_ids"]
        bounds = prefix_sums(np.array(shard["doc_lengths"]))
        if doc_id is not None:
            first = doc_ids.index(doc_id)
            count = doc_ids.count(doc_id)
            doc_ids = doc_ids[first : first + count]
            bounds = bounds[first : first + count + 1]
        token_ids = grammar.decode(bounds[0], bounds[-1])
        yield doc_ids, shard["start"] + bounds[:-1], Ragged(
            token_ids, bounds - bounds[0]
        )
