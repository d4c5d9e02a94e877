"""Re-Pair compression: encode a sequence of ids as a grammar in which each rule expands to a pair of symbols."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from backglance.llm.words import HASH_MULTIPLIER, prefix_sums, splitmix64

# Storing a rule and its length costs four symbols, so it only saves space if used more than four times.
MIN_PAIR_FREQUENCY = 5

_SLOT_BITS = 19


@dataclass(frozen=True)
class Grammar:
    """A sequence of ids compressed as a Re-Pair grammar.

    Symbol ``s`` is the terminal id ``alphabet[s]`` if ``s < len(alphabet)``, and rule ``s - len(alphabet)`` otherwise.
    ``rules`` holds one row of two symbols per rule, and ``lengths`` holds the number of ids each rule expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Build a grammar by replacing frequent pairs with new symbols, many per pass.

        When two pairs overlap, the more frequent takes priority. Passes repeat until no pair occurs
        ``MIN_PAIR_FREQUENCY`` times or the symbol space is exhausted. Symbols are 16-bit unless the alphabet leaves
        too few for rules. Any later pair that spans the same boundary as a rare pair is also rare, so each pass scans
        only the positions still flagged in ``is_active``.
        """
        is_present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_present)
        symbol_dtype = np.uint16 if len(alphabet) <= 3 << 14 else np.uint32
        sequence = (is_present.cumsum() - 1).astype(symbol_dtype).take(ids)
        max_symbols = np.iinfo(symbol_dtype).max + 1
        rules = np.empty((0, 2), symbol_dtype)
        lengths = np.ones(len(alphabet), np.int64)
        is_active = np.arange(len(sequence)) < len(sequence) - 1
        while (
            len(pair_starts := np.flatnonzero(is_active)) >= MIN_PAIR_FREQUENCY
            and len(lengths) < max_symbols
        ):
            new_rules, positions, rule_ids, is_active[pair_starts] = (
                _find_frequent_pairs(sequence, pair_starts, max_symbols - len(lengths))
            )
            sequence[positions + 1] = len(lengths) + rule_ids
            keep_mask = np.ones(len(sequence), bool)
            keep_mask[positions] = False
            sequence = sequence.compress(keep_mask)
            is_active = is_active.compress(keep_mask)
            rules = np.vstack([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))
        return cls(alphabet, rules, lengths[len(alphabet) :], sequence)

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> "Grammar":
        ids = np.frombuffer(alphabet, "<u4")
        rule_lengths = np.frombuffer(lengths, "<u4")
        symbol_dtype = _symbol_dtype(len(ids) + len(rule_lengths))
        return cls(
            ids,
            np.frombuffer(rules, symbol_dtype).reshape(-1, 2),
            rule_lengths,
            np.frombuffer(sequence, symbol_dtype),
        )

    def to_bytes(self) -> list[bytes]:
        """Serialize the four arrays as little-endian uint32, using uint16 for symbols if they all fit."""
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.lengths))
        parts = (
            (self.alphabet, "<u4"),
            (self.rules, symbol_dtype),
            (self.lengths, "<u4"),
            (self.sequence, symbol_dtype),
        )
        return [values.astype(dtype).tobytes() for values, dtype in parts]

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the ids in ``[start, end)``, using expansion lengths to locate the symbols that cover the range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        stop = np.searchsorted(self._offsets, end)
        base_offset = self._offsets[first]
        n_terminals = len(self.alphabet)
        left_children, right_children = self.rules.T.astype(np.int64, order="C")
        symbols = self.sequence[first:stop].astype(np.int64)
        positions = self._offsets[first:stop] - base_offset
        expanded = np.empty(self._offsets[stop] - base_offset, np.int64)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= n_terminals)
            rule_ids = symbols[nonterminal_idx] - n_terminals
            positions = positions[nonterminal_idx]
            left = left_children[rule_ids]
            symbols = np.append(left, right_children[rule_ids])
            positions = np.append(positions, positions + self._sizes[left])
        return self.alphabet.astype("<u4")[
            expanded[start - base_offset : end - base_offset]
        ]

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.append(np.ones(len(self.alphabet), np.int64), self.lengths)

    @cached_property
    def _offsets(self) -> np.ndarray:
        return prefix_sums(self._sizes[self.sequence])


def _symbol_dtype(n_symbols: int) -> str:
    return "<u2" if n_symbols <= 1 << 16 else "<u4"


def _find_frequent_pairs(
    sequence: np.ndarray, pair_starts: np.ndarray, max_rules: int
) -> tuple[np.ndarray, ...]:
    """Return up to ``max_rules`` new rules, their non-overlapping positions, and the rule id at each position.

    Only pairs at ``pair_starts`` are counted. A fourth array flags which of them may be frequent. The most frequent
    pair is selected at every counted occurrence, so each pass produces a rule whenever one is possible.
    """
    bits = 8 * sequence.itemsize
    is_adjacent = np.diff(pair_starts) == 1
    pairs = sequence.take(pair_starts).astype(f"uint{2 * bits}") << bits | sequence[
        1:
    ].take(pair_starts)
    overlapping = _find_overlapping_repeats(pairs, is_adjacent)
    sorted_pairs = np.sort(np.delete(pairs, overlapping))
    run_bounds = np.flatnonzero(
        np.concatenate([[True], sorted_pairs[1:] != sorted_pairs[:-1], [True]])
    )
    counts = np.diff(run_bounds)
    frequent = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    # Break ties by hash. Ordering by value would shrink a repeated run of ascending ids by only one pair per pass.
    frequent = frequent[
        np.argsort(splitmix64(sorted_pairs[run_bounds[frequent]].astype(np.uint64)))
    ]
    pairs_by_rank = np.insert(
        sorted_pairs[run_bounds[frequent[np.argsort(counts[frequent], kind="stable")]]],
        0,
        0,
    )

    # Rank 0 is a sentinel for no pair. On a hash collision, the less frequent pair is deferred to a later pass.
    slots = np.zeros(1 << _SLOT_BITS, np.int32)
    np.maximum.at(
        slots, _slot(pairs_by_rank), np.arange(len(pairs_by_rank), dtype=np.int32)
    )
    ranks = slots.take(_slot(pairs))
    is_active = ranks > 0
    ranks *= pairs_by_rank.take(ranks) == pairs
    ranks[overlapping] = 0
    prev_ranks = np.pad(ranks[:-1] * is_adjacent, (1, 0))
    next_ranks = np.pad(ranks[1:] * is_adjacent, (0, 1))
    candidate_idx = np.flatnonzero((ranks > prev_ranks) & (ranks > next_ranks))

    candidate_ranks = ranks[candidate_idx].astype(np.int64)
    selected_ranks = np.flatnonzero(np.bincount(candidate_ranks) >= MIN_PAIR_FREQUENCY)[
        -max_rules:
    ]
    rule_id_by_rank = np.full(len(pairs_by_rank), -1)
    rule_id_by_rank[selected_ranks] = np.arange(len(selected_ranks))
    rule_ids = rule_id_by_rank[candidate_ranks]
    applied_idx = np.flatnonzero(rule_ids >= 0)
    rules = np.column_stack(
        [pairs_by_rank[selected_ranks] >> bits, pairs_by_rank[selected_ranks]]
    ).astype(sequence.dtype)
    return (
        rules,
        pair_starts[candidate_idx[applied_idx]],
        rule_ids[applied_idx],
        is_active,
    )


def _slot(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (pairs * (HASH_MULTIPLIER >> 64 - bits) >> bits - _SLOT_BITS).astype(np.intp)


def _find_overlapping_repeats(pairs: np.ndarray, is_adjacent: np.ndarray) -> np.ndarray:
    """Return the indices of overlapping pairs: every second pair in a run of identical symbols."""
    repeats = np.flatnonzero((pairs[1:] == pairs[:-1]) & is_adjacent) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    return repeats[(repeats - run_starts) % 2 == 0]
