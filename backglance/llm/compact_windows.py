"""Compact windows: represent all contiguous subsequences that share a min-hash with three indices.

The root of a Cartesian tree is the position of the minimum value, and its subtrees cover the values on either side.
A node ``centre`` whose subtree spans ``[first, end)`` is the minimum of every subsequence of that span containing it.
Only about two nodes per ``width`` values span at least ``width``, and they cover all subsequences of that length.
"""

from typing import NamedTuple

import numpy as np

from backglance.llm.words import Ragged, hash_multipliers, splitmix64

_POSITION_MASK = (1 << 31) - 1
# Break ties between equal values by permuting their positions with this multiplier. With raw positions, a repeated
# word would produce a degenerate tree whose depth equals the text length.
_PERMUTATION_MULTIPLIER = 0x4F1BBCDD
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, _POSITION_MASK + 1)


class CompactWindows(NamedTuple):
    """Cartesian tree nodes sorted by ``centre``, as indices into the flattened values of all rows."""

    first: np.ndarray
    centre: np.ndarray
    end: np.ndarray


class SignatureCells(NamedTuple):
    """Inclusive ranges ``[first, last]`` of start positions whose subsequences share a ``signature``."""

    signature: np.ndarray
    first: np.ndarray
    last: np.ndarray


def build_compact_windows(hashes: Ragged, width: int) -> CompactWindows:
    """Return each row's tree nodes that span at least ``width``. All trees are built together, level by level."""
    tiebreakers = (
        np.arange(len(hashes.values), dtype=np.uint64) * _PERMUTATION_MULTIPLIER
        & _POSITION_MASK
    )
    sort_keys = np.append(
        hashes.values & ~np.uint64(_POSITION_MASK) | tiebreakers, np.uint64(0)
    )
    spans = np.column_stack([hashes.bounds[:-1], hashes.bounds[1:]])
    levels = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        centres = (
            np.minimum.reduceat(sort_keys, spans.ravel())[::2] * _INVERSE_MULTIPLIER
            & _POSITION_MASK
        ).view(np.int64)
        levels.append(np.column_stack([spans[:, 0], centres, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    nodes = np.vstack(levels)
    return CompactWindows(*nodes[np.argsort(nodes[:, 1])].T)


def build_signature_cells(
    tokens: Ragged, width: int, bands: int, band_hashes: int
) -> SignatureCells:
    """Group each row's subsequences of ``width`` tokens by signature, in each of ``bands`` LSH bands.

    A signature combines ``band_hashes`` min-hashes. Each hash's compact windows partition a row's start positions into
    intervals, which are intersected within a band to form cells. Every start position is in exactly one cell per band.
    """
    last_starts, cells = tokens.bounds[1:] - width, []
    for band in hash_multipliers(bands * band_hashes).reshape(bands, -1):
        trees = [
            build_compact_windows(
                Ragged(tokens.values * multiplier, tokens.bounds), width
            )
            for multiplier in band
        ]
        starts_by_tree = [
            np.maximum(tree.first, tree.centre - width + 1) for tree in trees
        ]
        first = np.sort(np.concatenate(starts_by_tree))
        first = first[np.diff(first, prepend=-1) > 0]
        last = np.minimum(
            np.append(first, len(tokens.values))[1:] - 1,
            last_starts[tokens.row_of(first)],
        )
        signature = np.zeros(len(first), np.uint64)
        for tree, interval_starts, multiplier in zip(trees, starts_by_tree, band):
            min_positions = tree.centre[
                np.searchsorted(interval_starts, first, "right") - 1
            ]
            signature += splitmix64(tokens.values[min_positions] ^ multiplier)
        cells.append((signature, first, last))
    return SignatureCells(*map(np.concatenate, zip(*cells)))
