"""Tokenize a batch of texts into words and shingles, represented as NumPy arrays of 64-bit hashes."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
SPACE = ord(" ")
WHITE_SPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: str, uppercase: str = "") -> bytes:
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


# Byte translation tables for tokenization. Each maps word separators to a space.
CASE_SENSITIVE_TABLE = _build_translation_table(WHITE_SPACE)
LOWER_CASE_TABLE = _build_translation_table(WHITE_SPACE, string.ascii_uppercase)
_STRIP_PUNCTUATION_TABLE = _build_translation_table(WHITE_SPACE + string.punctuation)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        return Ragged(
            self.values[concat_ranges(self.bounds[rows], lengths)], prefix_sums(lengths)
        )

    def sums(self) -> np.ndarray:
        return np.diff(prefix_sums(self.values)[self.bounds])

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.bounds] = True
        run_bounds = np.flatnonzero(is_run_start)
        return Ragged(
            sorted_rows.values[run_bounds[:-1]],
            np.searchsorted(run_bounds, self.bounds),
        ), np.diff(run_bounds)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, one row each in ``hashes`` and ``text``. Word ``i`` is ``text.values[starts[i]:ends[i]]``."""

    hashes: Ragged
    text: Ragged
    starts: np.ndarray
    ends: np.ndarray


class KarpRabin:
    """Polynomial rolling hash over spans of a sequence. Equal spans have the same hash regardless of position."""

    def __init__(self, values: np.ndarray):
        self._undo = np.full(
            len(values), pow(HASH_MULTIPLIER, -1, 1 << 64), np.uint64
        ).cumprod()
        self._prefixes = prefix_sums(
            values * np.full(len(values), HASH_MULTIPLIER, np.uint64).cumprod()
        )

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self._prefixes[starts + length] - self._prefixes[starts]) * self._undo[
            starts
        ]


def text_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(binary):
        return Ragged(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    raw = text_bytes(texts)
    data = np.frombuffer(raw.values.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[raw.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = Ragged(hash_bytes(data, starts, ends), np.searchsorted(starts, raw.bounds))
    return Words(hashes, Ragged(data, raw.bounds), starts, ends)


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits. The texts must be valid UTF-8."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_words(normalized, _STRIP_PUNCTUATION_TABLE)


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each row's shingles of ``width`` words, in order. A shorter row is one shingle; an empty row has none."""
    widths = np.clip(words.lengths, 1, width)
    counts = words.lengths - widths + 1
    hashes = KarpRabin(words.values).of(
        concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
    )
    return Ragged(splitmix64(hashes), prefix_sums(counts))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans use a vectorized path that reads eight bytes at a time."""
    lanes = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = splitmix64(
        (lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * HASH_MULTIPLIER
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        hashes[pending] = splitmix64(
            hashes[pending]
            ^ (
                lanes[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a different pseudorandom permutation of hashes."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64) * HASH_MULTIPLIER) | 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    bounds = prefix_sums(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading zero."""
    return np.cumulative_sum(values, include_initial=True)


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in a sorted array, or -1 if it is absent."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)
