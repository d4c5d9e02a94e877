"""Detect benchmark contamination in documents using greedy string tiling.

Short word n-grams (seeds) from each document are joined map-side with those of the benchmark. If the shared seeds
could cover enough of an item, the pair is tiled by repeatedly marking the longest common run of unmarked words in
both. Tiles may appear in any order, so an item is detected even if its sentences were reordered.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backglance.llm.tasks import (
    map_blocks,
    materialize,
    select_texts,
    rows_to_columns,
    valid_utf8_text,
    exclude_doc_ids,
)
from backglance.llm.words import (
    KarpRabin,
    Ragged,
    split_normalized_words,
    find_in_sorted,
    concat_ranges,
)

MIN_MATCH = 4
MIN_COVERAGE = 0.5
INDEX_BYTES = 32 << 20

_BITMAP_HASH_BITS = 24
_MATCH_SCHEMA = """doc_id bigint, item_id bigint, coverage double,
    tiles array<struct<item_word: bigint, doc_word: bigint, words: bigint>>"""


class Tile(NamedTuple):
    item_word: int
    doc_word: int
    words: int


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find document-item pairs where tiles cover at least ``min_coverage`` of the item's words.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` has ``item_id`` and ``text``. Case and punctuation are ignored, and a tile has at least ``min_match``
    words, so shorter, empty and null texts never match. Ties between equal-length runs are broken by earliest position
    in the item, then in the document. Long texts are not truncated. Documents with a null ID are skipped. Items are
    deduplicated, but duplicate documents are reported once per occurrence.

    The documents are never shuffled. The benchmark is broadcast in shards of about ``index_bytes`` of text, and each
    shard requires one pass over the documents.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("min_match must be positive and min_coverage in (0, 1]")
    texts = select_texts(docs).select("doc_id", valid_utf8_text())
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), valid_utf8_text())
        .filter("text != ''")
        .distinct()
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / index_bytes
    )

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _SeedIndex(shard_items, min_match, min_coverage)
        )
        matches = materialize(
            map_blocks(
                texts,
                lambda block: rows_to_columns(index.value.matches(block)),
                _MATCH_SCHEMA,
            ),
            "matches",
        )
        index.destroy()
        return matches

    return reduce(
        lambda acc, shard: acc.union(search_shard(shard)),
        range(1, n_shards),
        search_shard(0),
    )


def score_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``contaminated``, ``n_items`` matched, and the best ``coverage`` and its ``item`` per distinct ``doc_id``.

    Clean documents have coverage 0 and a null item. Ties go to the highest item ID. See ``find_benchmark_matches``.
    """
    best_match = F.max(F.struct("coverage", "item_id"))
    matches_by_doc = find_benchmark_matches(docs, benchmark, **options).groupBy(
        "doc_id"
    )
    match_stats = matches_by_doc.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), best_match.alias("best")
    )
    return (
        select_texts(docs)
        .select("doc_id")
        .distinct()
        .join(match_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.col("best.item_id").alias("item"),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows whose ``doc_id`` has a benchmark match, keeping null IDs. See ``find_benchmark_matches``."""
    return exclude_doc_ids(docs, find_benchmark_matches(docs, benchmark, **options))


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two sequences of word hashes, longest matches first."""
    item_seq = _TilingSequence(item)
    doc_seq = _TilingSequence(doc)
    tiles = []
    length = min(len(item), len(doc))
    while length := _longest_match_length(item_seq, doc_seq, min_match, length):
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item_seq.runs(
            length
        ), doc_seq.runs(length)
        is_shared = find_in_sorted(np.sort(item_hashes), doc_hashes) >= 0
        doc_starts_by_hash = defaultdict(deque)
        for start, run_hash in zip(
            doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
        ):
            doc_starts_by_hash[run_hash].append(start)
        for start, run_hash in zip(item_starts.tolist(), item_hashes.tolist()):
            while doc_starts_by_hash.get(run_hash) and item_seq.is_free(start, length):
                if doc_seq.is_free(
                    doc_start := doc_starts_by_hash[run_hash].popleft(), length
                ):
                    item_seq.mark(start, length)
                    doc_seq.mark(doc_start, length)
                    tiles.append(Tile(start, doc_start, length))
        length -= 1
    return tiles


class _TilingSequence:
    """A word sequence that tracks which words are already covered by a tile."""

    def __init__(self, words: np.ndarray):
        self._hashes = KarpRabin(words)
        self._room = np.arange(len(words), 0, -1)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and Karp-Rabin hashes of all runs of ``length`` unmarked words."""
        starts = np.flatnonzero(self._room >= length)
        return starts, self._hashes.of(starts, length)

    def is_free(self, start: int, length: int) -> bool:
        return self._room[start] >= length

    def mark(self, start: int, length: int) -> None:
        self._room[:start] = np.minimum(self._room[:start], np.arange(start, 0, -1))
        self._room[start : start + length] = 0


def _longest_match_length(
    item: _TilingSequence, doc: _TilingSequence, min_length: int, max_length: int
) -> int:
    """Binary search for the length of the longest common unmarked run. Return 0 if it is below ``min_length``."""
    longest, length = 0, max_length
    while min_length <= max_length:
        if (
            find_in_sorted(np.sort(item.runs(length)[1]), doc.runs(length)[1]) >= 0
        ).any():
            longest, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return longest


class _SeedIndex:
    """An index of benchmark seeds sorted by hash, with a bitmap prefilter that rejects most non-matching seeds."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float):
        self.min_match = min_match
        self.min_coverage = min_coverage
        self.item_ids = items["item_id"].to_pylist()
        self.items = split_normalized_words(items["text"].combine_chunks()).hashes
        starts, seeds = self._seeds(self.items)
        order = np.argsort(seeds)
        self.seeds = seeds[order]
        self.starts = starts[order]
        self.sieve = np.zeros(1 << _BITMAP_HASH_BITS - 3, np.uint8)
        np.bitwise_or.at(self.sieve, *_bitmap_positions(seeds))

    def matches(self, block: pa.RecordBatch) -> Iterator[tuple]:
        docs = split_normalized_words(block["text"]).hashes
        starts, seeds = self._seeds(docs)
        byte_offsets, bit_masks = _bitmap_positions(seeds)
        candidate_indices = np.flatnonzero(self.sieve[byte_offsets] & bit_masks)
        matched_indices = candidate_indices[
            find_in_sorted(self.seeds, seeds[candidate_indices]) >= 0
        ]
        hits = Ragged(
            seeds[matched_indices],
            np.searchsorted(starts[matched_indices], docs.bounds),
        )
        for row in np.flatnonzero(hits.lengths):
            for item in self._coverable_items(np.unique(hits[row])):
                tiles = greedy_string_tiling(
                    self.items[item], docs[row], self.min_match
                )
                coverage = sum(tile.words for tile in tiles) / len(self.items[item])
                if coverage >= self.min_coverage:
                    yield block["doc_id"][row].as_py(), self.item_ids[
                        item
                    ], coverage, sorted(tiles)

    def _coverable_items(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items that could reach ``min_coverage``.

        Tiles consist of shared seeds, so the words those seeds cover give an upper bound on an item's coverage.
        """
        left = np.searchsorted(self.seeds, seeds)
        right = np.searchsorted(self.seeds, seeds, "right")
        starts = np.sort(self.starts[concat_ranges(left, right - left)])
        new_word_counts = np.minimum(
            np.diff(starts, prepend=-self.min_match), self.min_match
        )
        seed_items = self.items.row_of(starts)
        group_starts = np.flatnonzero(np.diff(seed_items, prepend=-1))
        items = seed_items[group_starts]
        item_lengths = self.items.bounds[items + 1] - self.items.bounds[items]
        return items[
            np.add.reduceat(new_word_counts, group_starts) / item_lengths
            >= self.min_coverage
        ]

    def _seeds(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.lengths - self.min_match + 1, 0)
        )
        return starts, KarpRabin(words.values).of(starts, self.min_match)


def _bitmap_positions(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bit_indices = (seeds >> 64 - _BITMAP_HASH_BITS).view(np.int64)
    return bit_indices >> 3, 1 << (bit_indices & 7).astype(np.uint8)
