"""Detect passages that are exact or near duplicates of text in an earlier document.

The compact-windows algorithm groups a text's sliding windows into a few cells, each with one MinHash signature. Each
cell is first joined to the earliest cell with its signature, so a million copies of a passage take only a million
comparisons. The intervals a document matches in one source are merged, extracted from that source and verified.

The earliest cell may contain only part of a passage. Windows that collide in every band but appear in none of their
sources are therefore fingerprinted and matched against each other, so no exact repeat is missed for that reason.

The earliest cell may also be less similar than a later one. When verified passages do not fully cover a cell, the
distinct texts with its signature (its variants) are therefore compared in tiles (block pairs) of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from backglance.functions.columns import named_struct
from backglance.llm.compact_windows import build_signature_cells
from backglance.llm.tasks import (
    blocks,
    map_blocks,
    map_groups,
    map_partitions,
    numbers,
    materialize,
    select_texts,
    rows_to_columns,
)
from backglance.llm.words import (
    LOWER_CASE_TABLE,
    KarpRabin,
    Ragged,
    find_in_sorted,
    concat_ranges,
    prefix_sums,
    hash_shingles,
    split_words,
    text_bytes,
)
from backglance.operators.skew import join_to_aggregate

_CELL_SCHEMA = "signature bigint, doc_id bigint, span bigint, holders int"
_PASSAGE_SCHEMA = (
    "doc_id bigint, start bigint, end bigint, source_doc_id bigint, similarity double"
)
_FINDING_SCHEMA = f"{_PASSAGE_SCHEMA}, fingerprint bigint, signature bigint, text binary, covered binary, unsettled boolean"
# Maximum number of windows on each side of a text-by-source similarity matrix.
_MATRIX_BATCH_SIZE = 128


@dataclass(frozen=True)
class PassageSearch:
    """Settings for repeated passage detection.

    A passage has at least ``min_words`` words, split on ASCII whitespace with A-Z lowercased. It repeats another if
    their shingle sets (``shingle_words`` consecutive words each) have a Jaccard similarity of at least ``threshold``.
    Windows are compared if they match on all ``band_hashes`` min-hashes in any of the ``bands`` LSH bands. Exact
    repeats always collide. By default, a minimum-length passage at the threshold collides 95% of the time, and longer
    ones almost always. A tile holds up to two blocks of about ``block_variants`` cells.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 3
    band_hashes: int = 2
    block_variants: int = 4_000

    def __post_init__(self):
        counts_valid = (
            self.min_words >= self.shingle_words
            and min(self.shingle_words, self.bands, self.band_hashes) > 0
        )
        if not counts_valid or self.block_variants < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"unusable settings: {self}")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Find the passages in each document that also appear in a document with a smaller id.

    Columns: ``doc_id``, ``start`` and ``end`` (UTF-8 byte offsets), ``source_doc_id`` and ``similarity``. Overlapping
    passages are merged, keeping the smallest source id and the lowest similarity. Null, blank and short texts have no
    passages, long texts are not truncated, and repeats within one document are not reported. Rows with a null id are
    skipped. Duplicate rows count as one document; different texts with the same id are all searched and their spans
    merged. Empty input returns no rows.
    """
    texts = (
        select_texts(docs)
        .filter("text IS NOT NULL")
        .withColumn("text", F.col("text").cast("binary"))
    )
    hits = _with_earliest_source(
        map_partitions(
            texts,
            lambda batches: map(partial(_compute_batch_cells, search), batches),
            _CELL_SCHEMA,
        )
    )

    cell = F.struct("span", "signature").alias("cell")
    islands = _group_overlapping_intervals(
        hits.select("doc_id", "source", cell, *_unpack_span("source_span")),
        "doc_id",
        "source",
    )
    source_spans = islands.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.collect_list("cell").alias("cells"),
    )
    # Both joins use `texts` unchanged, so that Spark shuffles it only once.
    with_source_text = source_spans.withColumnsRenamed(
        {"doc_id": "asker", "source": "doc_id"}
    ).join(texts, "doc_id")
    excerpt = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    cross_doc_excerpt = F.when(
        F.col("asker") != F.col("doc_id"),
        named_struct(source=F.col("doc_id"), text=excerpt),
    )
    excerpts = with_source_text.select(
        F.col("asker").alias("doc_id"), "cells", cross_doc_excerpt.alias("excerpt")
    )
    per_doc = excerpts.groupBy("doc_id").agg(
        F.flatten(F.collect_list("cells")).alias("cells"),
        F.collect_set("excerpt").alias("excerpts"),
    )
    findings = materialize(
        map_blocks(
            per_doc.join(texts, "doc_id"),
            partial(_verify_candidates, search),
            _FINDING_SCHEMA,
        ),
        "findings",
    )

    verified = findings.filter("similarity IS NOT NULL").select(
        "doc_id", "start", "end", "source_doc_id", "similarity"
    )
    exact_repeats = _find_exact_repeats(findings.filter("fingerprint IS NOT NULL"))
    tiles = _build_block_pairs(
        findings.filter("signature IS NOT NULL"), search.block_variants
    )
    near_repeats = map_groups(
        tiles,
        ["lot", "low", "high"],
        partial(_verify_block_pair, search),
        _PASSAGE_SCHEMA,
    )
    return (
        _group_overlapping_intervals(
            verified.union(exact_repeats).union(near_repeats), "doc_id"
        )
        .agg(F.min("start"), F.max("end"), F.min("source_doc_id"), F.min("similarity"))
        .drop("island")
        .toDF(*verified.columns)
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the spans returned by ``find_repeated_passages`` from ``text``, leaving everything else unchanged."""
    spans = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    rows = docs.select(
        "doc_id",
        F.struct("*").alias("row"),
        F.col("text").cast("binary").alias("bytes"),
    )
    starts = F.array_prepend(F.col("spans.end"), 0)
    ends = F.array_append(F.col("spans.start"), F.length("bytes").cast("bigint"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )
    updated_row = F.col("row").withField(
        "text", F.coalesce(F.array_join(segments, ""), F.col("row.text"))
    )
    return (
        rows.join(spans, "doc_id", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _with_earliest_source(cells: DataFrame) -> DataFrame:
    """Return the later cells of each multi-document signature, with the earliest as ``source`` and ``source_span``.

    To avoid skew, only each batch's first cell goes to its signature's partition. The rest are salted by ``doc_id``
    and look up their source afterwards, in a join whose skewed partitions Spark can split.
    """
    is_salted = F.col("holders") == 0
    window = Window.partitionBy(
        "signature", F.when(is_salted, F.col("doc_id"))
    ).orderBy("doc_id", "span")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggs = {
        "source": F.first("doc_id"),
        "source_span": F.first("span"),
        "all_holders": F.sum("holders"),
    }
    rank_cols = {"is_earliest": ~is_salted & (F.row_number().over(window) == 1)}
    with_source = cells.withColumns(
        {name: agg.over(full_window) for name, agg in aggs.items()} | rank_cols
    )
    shared_cells = materialize(
        with_source.filter("all_holders != 1").drop("all_holders"), "shared-cells"
    )
    earliest = shared_cells.filter("is_earliest").select(
        "signature", "source", "source_span"
    )
    salted_cells = (
        shared_cells.filter(is_salted)
        .drop("source", "source_span")
        .join(earliest, "signature")
    )
    return (
        shared_cells.filter(~is_salted)
        .filter("NOT is_earliest")
        .unionByName(salted_cells)
    )


def _find_exact_repeats(windows: DataFrame) -> DataFrame:
    """Return the windows whose fingerprint also appears in an earlier document."""
    id_ranges = windows.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    repeated = join_to_aggregate(
        windows, id_ranges.filter("first < last"), "fingerprint"
    ).filter("first < doc_id")
    return repeated.select("doc_id", "start", "end", "first", F.lit(1.0))


def _build_block_pairs(cells: DataFrame, block_variants: int) -> DataFrame:
    """Assign variants to tiles so that any two with the same signature share a tile.

    Only signatures with an unresolved variant after their first are included. Later copies of a variant are dropped,
    since they are found as exact repeats. Signatures with many variants are split into blocks, which are then paired.
    The rest are hashed into buckets (``lot``) of about one block, to avoid a separate call per signature.
    """
    with_digest = cells.withColumn("digest", F.xxhash64("text"))
    deduplicated = with_digest.groupBy("signature", "digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("unsettled").alias("unsettled")
    )
    variants = materialize(deduplicated, "variants")
    signature_stats = variants.groupBy("signature").agg(
        F.ceil(F.count("*") / block_variants).alias("blocks"),
        F.min("doc_id").alias("first"),
        F.max(F.when(F.col("unsettled"), F.col("doc_id"))).alias("last"),
    )
    candidates = join_to_aggregate(
        variants.drop("unsettled"), signature_stats.filter("first < last"), "signature"
    ).filter("doc_id <= last")
    is_single_block = F.col("blocks") == 1
    n_buckets = variants.count() // block_variants + 1
    replicated = with_digest.join(candidates, ["signature", "digest", "doc_id"]).select(
        *("signature", "doc_id", "start", "text", "covered"),
        F.when(is_single_block, F.pmod("signature", F.lit(n_buckets)))
        .otherwise(F.col("signature"))
        .alias("lot"),
        F.pmod(F.xxhash64("doc_id", "start"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"),
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return (
        replicated.filter(is_single_block | (F.col("block") != F.col("partner")))
        .withColumns(tile_keys)
        .drop("block", "partner")
    )


def _group_overlapping_intervals(intervals: DataFrame, *keys: str) -> GroupedData:
    """Group overlapping or adjacent ``start``/``end`` intervals within each key (gaps and islands)."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn("apart", F.col("start") > prev_max_end)
    return flagged.withColumn("island", F.count_if("apart").over(window)).groupBy(
        *keys, "island"
    )


def _unpack_span(span_col: str) -> tuple[Column, Column]:
    """Unpack a span into ``start`` and ``end``. The high 32 bits hold its start and the low 32 bits its length."""
    start = F.shiftright(span_col, 32)
    return start.alias("start"), (start + F.col(span_col).bitwiseAND(0xFFFFFFFF)).alias(
        "end"
    )


class _ShingledTexts:
    """Shingle hashes for a batch of texts, with each shingle's start and end byte offsets within its text."""

    def __init__(self, texts: pa.Array, search: PassageSearch):
        words = split_words(texts, LOWER_CASE_TABLE)
        shingles = hash_shingles(words.hashes, search.shingle_words)
        counts = np.where(words.hashes.lengths >= search.min_words, shingles.lengths, 0)
        self.tokens = Ragged(
            shingles.values[concat_ranges(shingles.bounds[:-1], counts)],
            prefix_sums(counts),
        )
        first_words = concat_ranges(words.hashes.bounds[:-1], counts)
        offsets = np.repeat(words.text.bounds[:-1], counts)
        self.starts = Ragged(words.starts[first_words] - offsets, self.tokens.bounds)
        self.ends = Ragged(
            words.ends[first_words + search.shingle_words - 1] - offsets,
            self.tokens.bounds,
        )


def _compute_batch_cells(search: PassageSearch, batch: pa.RecordBatch) -> list:
    """Compute a batch's cells. ``holders`` is a signature's document count on its first cell, and 0 on the rest."""
    cells = np.hstack(
        [
            np.empty((3, 0), np.int64),
            *(_compute_block_cells(search, block) for block in blocks([batch])),
        ]
    )
    order = np.argsort(cells[0])
    same_as_prev = np.pad(np.diff(cells[0, order]) == 0, 1)
    duplicates = order[np.flatnonzero(same_as_prev[:-1] | same_as_prev[1:])]
    duplicates = duplicates[np.lexsort(cells[::-1, duplicates])]
    new_signature, new_doc = (
        np.diff(cells[:2, duplicates], prepend=~cells[:2, duplicates[:1]]) != 0
    )
    doc_counts = np.ones(len(order), np.int32)
    doc_counts[duplicates] = 0
    doc_counts[duplicates[new_signature]] = np.add.reduceat(
        new_signature | new_doc, np.flatnonzero(new_signature)
    )
    return [*cells, doc_counts]


def _compute_block_cells(search: PassageSearch, block: pa.RecordBatch) -> np.ndarray:
    """Return a block's cells as a (3, n) array of signatures, document ids and packed spans."""
    texts = _ShingledTexts(block["text"], search)
    cells = build_signature_cells(
        texts.tokens, search.width, search.bands, search.band_hashes
    )
    doc_ids = numbers(block["doc_id"])[texts.tokens.row_of(cells.first)]
    start = texts.starts.values[cells.first]
    end = texts.ends.values[cells.last + search.width - 1]
    return np.stack(
        [cells.signature.view(np.int64), doc_ids, start << 32 | end - start]
    )


class _Finding(NamedTuple):
    """A verified passage with its ``similarity``, a window with its ``fingerprint``, or a cell with its ``signature``."""

    doc_id: int
    start: int
    end: int
    source_doc_id: int | None = None
    similarity: float | None = None
    fingerprint: int | None = None
    signature: int | None = None
    text: bytes | None = None
    covered: bytes | None = None
    unsettled: bool | None = None


def _verify_candidates(search: PassageSearch, block: pa.RecordBatch) -> list:
    """Return each document's verified passages, plus the windows and cells with no exact match in its sources.

    A cell's text is padded so that it extends past a changed word at its boundary. ``covered`` is a mask with one byte
    per shingle, set if the shingle is part of a verified passage.
    """
    texts = _ShingledTexts(block["text"], search)
    excerpts = block["excerpts"].flatten()
    width = search.width
    source_tokens = _ShingledTexts(excerpts.field("text"), search).tokens
    source_ids = excerpts.field("source").to_pylist()
    excerpt_indices = Ragged(
        np.arange(len(excerpts)),
        prefix_sums(numbers(block["excerpts"].value_lengths())),
    )
    cells = block["cells"].flatten()
    bounds = prefix_sums(numbers(block["cells"].value_lengths()))
    spans, signatures = (
        Ragged(numbers(cells.field(name)), bounds) for name in ("span", "signature")
    )
    findings = []
    for row, (doc_id, content) in enumerate(
        zip(block["doc_id"].to_pylist(), block["text"].to_pylist())
    ):
        tokens = texts.tokens[row]
        starts = texts.starts[row]
        ends = texts.ends[row]
        text = _ShingleWindows(tokens, width)
        fingerprints = _compute_fingerprints(tokens, width)
        unmatched = np.ones(len(fingerprints), bool)
        covered = np.zeros(len(tokens), bool)
        for i in excerpt_indices[row]:
            exact_mask = _exact_match_mask(fingerprints, source_tokens[i], width)
            unmatched &= ~exact_mask
            for first, end, similarity in _find_common_passages(
                text, _ShingleWindows(source_tokens[i], width), exact_mask, search
            ):
                findings.append(
                    _Finding(
                        doc_id, starts[first], ends[end - 1], source_ids[i], similarity
                    )
                )
                covered[first:end] = True

        firsts, stops = _windows_in_spans(spans[row], starts, ends[width - 1 :])
        deltas = np.bincount(firsts, minlength=len(tokens) + 1) - np.bincount(
            stops, minlength=len(tokens) + 1
        )
        remaining = np.flatnonzero(
            unmatched & (deltas.cumsum()[: len(fingerprints)] >= search.bands)
        )
        windows = zip(
            starts[remaining],
            ends[remaining + width - 1],
            fingerprints[remaining].view(np.int64),
        )
        findings += [
            _Finding(doc_id, start, end, fingerprint=fingerprint)
            for start, end, fingerprint in windows
        ]

        unmatched_cumsum = prefix_sums(unmatched)
        differs = unmatched_cumsum[stops] > unmatched_cumsum[firsts]
        for signature, first, end in zip(
            signatures[row][differs], firsts[differs], stops[differs] + width - 1
        ):
            padded = slice(
                max(first - search.shingle_words, 0), end + search.shingle_words
            )
            start, stop = starts[padded][0], ends[padded][-1]
            cell = (
                signature,
                content[start:stop],
                covered[padded].tobytes(),
                not covered[first:end].all(),
            )
            findings.append(_Finding(doc_id, start, stop, None, None, None, *cell))
    return rows_to_columns(findings)


def _verify_block_pair(search: PassageSearch, tile: pa.RecordBatch) -> list:
    """Compare variants with earlier ones of the same signature and return the passages that extend their coverage.

    Each variant is filtered first against the union of all earlier variants' shingles, then against each one's. Both
    filters use similarity upper bounds, so only pairs that cannot add coverage skip verification.
    """
    tile = tile.sort_by(
        [(name, "ascending") for name in ("signature", "doc_id", "start")]
    )
    texts = _ShingledTexts(tile["text"], search)
    width = search.width
    signatures, doc_ids, offsets = (
        numbers(tile[name]) for name in ("signature", "doc_id", "start")
    )
    rows = texts.tokens.rows
    bounds = texts.tokens.bounds
    group_starts = np.searchsorted(signatures, signatures)
    windows = _ShingleWindows(
        texts.tokens.values ^ signatures.view(np.uint64)[rows], width
    )
    window_rows = rows[: len(windows.sizes)]
    valid_starts = np.flatnonzero(window_rows == rows[width - 1 :])
    min_sizes = np.minimum.reduceat(
        windows.sizes[valid_starts], np.searchsorted(valid_starts, bounds[:-1])
    )
    group_min_sizes = min_sizes.copy()
    np.minimum.at(group_min_sizes, group_starts, min_sizes)

    _, repeated = _encode_and_flag_seen(
        _compute_fingerprints(windows.tokens, width)[valid_starts],
        doc_ids[window_rows[valid_starts]],
    )
    covered = Ragged(
        text_bytes(tile["covered"]).values.view(bool)
        | _coverage_mask(valid_starts[repeated], width, len(rows)),
        bounds,
    )
    codes, seen = _encode_and_flag_seen(windows.tokens, doc_ids[rows])
    upper_bound = _similarity_upper_bound(
        windows.count(seen), windows.sizes, group_min_sizes[group_starts][window_rows]
    )
    is_candidate = seen & _coverage_mask(
        valid_starts[upper_bound[valid_starts] >= search.threshold], width, len(rows)
    )

    positions, passages = np.full(len(codes), -1), []
    for row in np.flatnonzero(
        _extends_coverage(
            covered.values, *_mask_bounds(Ragged(is_candidate, bounds)), width
        )
    ):
        text = _ShingleWindows(texts.tokens[row], width)
        row_codes = codes[bounds[row] : bounds[row + 1]]
        group_start = group_starts[row]
        n_sources = np.searchsorted(doc_ids[group_start:row], doc_ids[row])
        source_slice = slice(bounds[group_start], bounds[group_start + n_sources])
        in_source = np.zeros((n_sources, len(row_codes) + 1), bool)
        positions[row_codes] = np.arange(len(row_codes))
        in_source[rows[source_slice] - group_start, positions[codes[source_slice]]] = (
            True
        )
        extents = _candidate_passage_bounds(
            text,
            in_source[:, positions[row_codes]],
            min_sizes[group_start : group_start + n_sources],
            search,
        )
        positions[row_codes] = -1
        fingerprints = _compute_fingerprints(text.tokens, width)
        pending = np.ones(n_sources, bool)
        while (
            pending := pending & _extends_coverage(covered[row], *extents, width)
        ).any():
            source_row = group_start + pending.argmax()
            pending[source_row - group_start] = False
            exact_mask = _exact_match_mask(
                fingerprints, texts.tokens[source_row], width
            )
            for first, end, similarity in _find_common_passages(
                text,
                _ShingleWindows(texts.tokens[source_row], width),
                exact_mask,
                search,
            ):
                if not covered[row][first:end].all():
                    covered[row][first:end] = True
                    span = (
                        offsets[row] + texts.starts[row][first],
                        offsets[row] + texts.ends[row][end - 1],
                    )
                    passages.append(
                        (doc_ids[row], *span, doc_ids[source_row], similarity)
                    )
    return rows_to_columns(passages)


def _encode_and_flag_seen(
    values: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the values and flag those first seen in an earlier document."""
    _, first_indices, codes = np.unique(values, return_index=True, return_inverse=True)
    return codes, doc_ids[first_indices][codes] < doc_ids


def _coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask over ``size`` shingles, marking those covered by the windows at ``starts``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + width, minlength=size + 1
    )
    return deltas.cumsum()[:size] > 0


def _mask_bounds(mask: Ragged) -> np.ndarray:
    """Return the (2, n) half-open bounds of each row's true values. If a row has none, both equal the row's start."""
    positions = np.append(np.flatnonzero(mask.values), len(mask.values))
    edges = np.searchsorted(positions, mask.bounds)
    return np.where(
        np.diff(edges) > 0,
        [positions[edges[:-1]], positions[edges[1:] - 1] + 1],
        mask.bounds[:-1],
    )


def _extends_coverage(
    covered: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Flag the intervals that are long enough for a passage and contain an uncovered shingle."""
    uncovered_cumsum = prefix_sums(~covered)
    return (ends - starts >= width) & (
        uncovered_cumsum[ends] > uncovered_cumsum[starts]
    )


def _compute_fingerprints(tokens: np.ndarray, width: int) -> np.ndarray:
    return KarpRabin(tokens).of(np.arange(len(tokens) - width + 1), width)


def _exact_match_mask(
    fingerprints: np.ndarray, source: np.ndarray, width: int
) -> np.ndarray:
    return (
        find_in_sorted(np.sort(_compute_fingerprints(source, width)), fingerprints) >= 0
    )


def _windows_in_spans(
    spans: np.ndarray, starts: np.ndarray, window_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the half-open range of window indices contained in each packed span."""
    first = np.searchsorted(starts[: len(window_ends)], spans >> 32)
    return first, np.searchsorted(
        window_ends, (spans >> 32) + (spans & 0xFFFFFFFF), "right"
    )


class _ShingleWindows:
    """All sliding windows of ``width`` shingles over a sequence, each treated as a set."""

    def __init__(self, tokens: np.ndarray, width: int):
        self.tokens = tokens
        self.width = width

    @cached_property
    def order(self) -> np.ndarray:
        return np.argsort(self.tokens, kind="stable")

    @cached_property
    def since(self) -> np.ndarray:
        """For each shingle, the earliest window in which it is the first occurrence of its value."""
        first_window = np.maximum(np.arange(len(self.tokens)) - self.width + 1, 0)
        duplicates = np.flatnonzero(np.diff(self.tokens[self.order]) == 0)
        first_window[self.order[duplicates + 1]] = np.maximum(
            first_window[self.order[duplicates + 1]], self.order[duplicates] + 1
        )
        return first_window

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.count(np.ones(len(self.tokens), bool))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the distinct shingles that ``mask`` selects in each window. Equal shingles must share a mask value."""
        n_added = np.bincount(self.since[mask], minlength=len(mask)).cumsum()
        return (n_added - prefix_sums(mask)[:-1])[: max(len(mask) - self.width + 1, 0)]


def _find_common_passages(
    text: _ShingleWindows,
    source: _ShingleWindows,
    exact_mask: np.ndarray,
    search: PassageSearch,
) -> Iterator[tuple[int, int, float]]:
    """Yield the start shingle, end shingle and similarity of each passage of ``text`` that also appears in ``source``.

    ``exact_mask`` flags the windows with an exact match in ``source``. Other windows need at least the overlap of two
    windows at the threshold. Runs of these are trimmed to shared shingles and compared with the matching source range.
    Windows that no such run resolves are verified individually, and those that pass are merged.
    """
    width = search.width
    exact_runs = list(_merge_overlapping_windows(exact_mask, search.width))
    yield from ((start, end, 1.0) for start, end in exact_runs)
    if exact_mask.all():
        return
    positions = find_in_sorted(source.tokens[source.order], text.tokens)
    in_source = positions >= 0
    overlap_cumsum = prefix_sums(in_source)
    if overlap_cumsum[-1] / text.sizes.min() < search.threshold:
        return
    unresolved = (
        _similarity_upper_bound(text.count(in_source), text.sizes, source.sizes.min())
        >= search.threshold
    )
    min_overlap = math.ceil(
        round(2 * width * search.threshold / (1 + search.threshold), 9)
    )
    for windows, start, end in _find_trimmed_runs(
        overlap_cumsum[width:] - overlap_cumsum[:-width] >= min_overlap,
        in_source,
        width,
    ):
        if (start, end) not in exact_runs:
            source_indices = source.order[positions[start:end][in_source[start:end]]]
            text_set = set(text.tokens[start:end].tolist())
            source_set = set(
                source.tokens[source_indices.min() : source_indices.max() + 1].tolist()
            )
            if (
                similarity := len(text_set & source_set) / len(text_set | source_set)
            ) < search.threshold:
                continue
            yield start, end, similarity
        unresolved[windows] = False
    best = _best_similarities(text, source, unresolved, search.threshold)
    for windows, start, end in _find_trimmed_runs(
        best >= search.threshold, in_source, width
    ):
        if (start, end) not in exact_runs:
            yield start, end, best[windows][best[windows] >= search.threshold].min()


def _candidate_passage_bounds(
    text: _ShingleWindows,
    in_source: np.ndarray,
    min_sizes: np.ndarray,
    search: PassageSearch,
) -> np.ndarray:
    """Return the (2, n) start and end shingle indices that bound what ``text`` could share with each source.

    Each row of ``in_source`` flags the shingles found in one source. ``min_sizes`` holds each source's smallest number
    of distinct shingles per window.
    """
    positions = np.arange(len(text.tokens))[:, None]
    starts = np.arange(len(text.sizes))
    first_in_window = (text.since[:, None] <= starts) & (starts <= positions)
    in_window = (starts <= positions) & (positions < starts + text.width)
    overlap = np.matmul(in_source, first_in_window, dtype=np.float32)
    is_candidate = (
        _similarity_upper_bound(overlap, text.sizes, min_sizes[:, None])
        >= search.threshold
    )
    candidate_shingles = in_source & (
        np.matmul(is_candidate, in_window.T, dtype=np.float32) > 0
    )
    bounds = np.arange(len(in_source) + 1) * len(positions)
    return _mask_bounds(Ragged(candidate_shingles.ravel(), bounds)) - bounds[:-1]


def _similarity_upper_bound(
    overlap: np.ndarray, sizes: np.ndarray, min_size: np.ndarray
) -> np.ndarray:
    """Return the maximum Jaccard similarity to a set of at least ``min_size`` values that shares at most ``overlap``."""
    return overlap / (sizes + np.maximum(min_size - overlap, 0))


def _best_similarities(
    text: _ShingleWindows, source: _ShingleWindows, mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each selected window's best similarity to any ``source`` window; exact at or above ``threshold``."""
    best = np.zeros(len(mask))
    starts = np.flatnonzero(mask)
    offsets = np.arange(text.width)
    for text_batch in _iter_batches(starts):
        vocab, codes = np.unique(
            text.tokens[text_batch[:, None] + offsets], return_inverse=True
        )
        text_matrix = _multi_hot_encode(codes, len(vocab))
        source_codes = find_in_sorted(vocab, source.tokens)
        for source_batch in _iter_batches(
            np.flatnonzero(source.count(source_codes >= 0) / source.sizes >= threshold)
        ):
            overlap = (
                text_matrix
                @ _multi_hot_encode(
                    source_codes[source_batch[:, None] + offsets], len(vocab)
                ).T
            )
            similarities = overlap / (
                text.sizes[text_batch, None] + source.sizes[source_batch] - overlap
            )
            best[text_batch] = np.maximum(best[text_batch], similarities.max(axis=1))
    return best


def _iter_batches(starts: np.ndarray) -> Iterator[np.ndarray]:
    return (
        starts[offset : offset + _MATRIX_BATCH_SIZE]
        for offset in range(0, len(starts), _MATRIX_BATCH_SIZE)
    )


def _multi_hot_encode(codes: np.ndarray, size: int) -> np.ndarray:
    """Encode each row of codes as a multi-hot vector of length ``size``. The code -1 is ignored."""
    encoded = np.zeros((len(codes), size + 1), np.float32)
    np.put_along_axis(encoded, codes, 1, axis=1)
    return encoded[:, :size]


def _find_trimmed_runs(
    mask: np.ndarray, in_source: np.ndarray, width: int
) -> Iterator[tuple[slice, int, int]]:
    """Yield each run's window slice and its shingle bounds trimmed to ``in_source``, if long enough for a passage."""
    for start, end in _merge_overlapping_windows(mask, width):
        matches = start + np.flatnonzero(in_source[start:end])
        if matches[-1] + 1 - matches[0] >= width:
            yield slice(start, end - width + 1), matches[0], matches[-1] + 1


def _merge_overlapping_windows(
    mask: np.ndarray, width: int
) -> Iterator[tuple[int, int]]:
    """Merge the overlapping windows selected by ``mask`` into runs and return their start and end shingle indices."""
    starts = np.flatnonzero(mask)
    gaps = np.flatnonzero(np.diff(starts) > width)
    return zip(
        [*starts[:1], *starts[gaps + 1]], [*starts[gaps] + width, *starts[-1:] + width]
    )
