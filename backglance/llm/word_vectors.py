"""Word vectors built with random indexing.

Every word has a fixed index vector with one +1 and one -1. Its context vector is the sum of its neighbours' index
vectors over the whole corpus, so words that occur in similar contexts get similar vectors. Words are hashed to a fixed
number of slots. Word shapes (character class of the first and last byte, bucketed length) get vectors in the same way,
which provides a signal for words too rare to have a meaningful vector of their own.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backglance.llm.tasks import blocks, map_partitions, numbers
from backglance.llm.words import (
    CASE_SENSITIVE_TABLE,
    Ragged,
    hash_multipliers,
    split_words,
)

DIMENSIONS = 48
WORD_SLOTS = 1 << 15
CONTEXT_WINDOW = 2

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]",
    string.punctuation,
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next((i for i, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars), 0)
        for byte in range(256)
    ]
)
_SHAPE_SLOTS = 8 * 8 * 4


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one row per shape, then one per word slot. Rows have unit norm, or are zero if unseen."""

    table: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        dimensions: int = DIMENSIONS,
        word_slots: int = WORD_SLOTS,
        window: int = CONTEXT_WINDOW,
    ) -> "WordVectors":
        """Sum context vectors over the corpus. Only one row per slot is shuffled per task and collected to the driver."""
        n_slots = _SHAPE_SLOTS + word_slots
        axis_cols = [f"axis_{i}" for i in range(dimensions)]

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            sums = np.zeros((n_slots, dimensions), np.int64)
            for block in blocks(batches):
                for slots in word_and_shape_slots(block["text"], word_slots):
                    add_context_vectors(sums, slots, window)
            nonzero_slots = np.flatnonzero(sums.any(axis=1))
            yield [nonzero_slots, *sums[nonzero_slots].T]

        schema = ", ".join(f"{name} bigint" for name in ["slot", *axis_cols])
        partial_sums = map_partitions(
            docs.select(F.col("text").cast("string")), aggregate_partition, schema
        )
        totals = partial_sums.groupBy("slot").sum(*axis_cols).toArrow()
        slots, *columns = map(numbers, totals.columns)
        table = np.zeros((n_slots, dimensions), np.float32)
        table[slots] = np.column_stack(columns)
        # The signed square root keeps the most frequent neighbours from dominating every vector.
        damped = np.sign(table) * np.sqrt(np.abs(table))
        return cls(
            damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)
        )

    @property
    def pooled_width(self) -> int:
        return 3 * self.table.shape[1] + 4

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one pooled feature vector per text, or zeros for a text with no words.

        The features are the mean and standard deviation of the word vectors, the mean shape vector, the logs of the
        word count, distinct word count and mean word frequency, and the fraction of words that repeat the previous one.
        """
        pooled = np.zeros((len(texts), self.pooled_width), np.float32)
        words, shapes = word_and_shape_slots(texts, len(self.table) - _SHAPE_SLOTS)
        (distinct, counts), lengths = words.counted(), words.lengths
        term_freqs = Ragged(
            (counts / lengths[distinct.rows]).astype(np.float32), distinct.bounds
        )
        for row in np.flatnonzero(lengths):
            vectors = self.table.take(distinct[row], axis=0)
            length = lengths[row]
            mean = term_freqs[row] @ vectors
            std = np.sqrt(term_freqs[row] @ (vectors - mean) ** 2)
            shape_sum = (
                np.bincount(shapes[row], minlength=_SHAPE_SLOTS).astype(np.float32)
                @ self.table[:_SHAPE_SLOTS]
            )
            log_counts = np.log([1 + length, 1 + len(vectors), length / len(vectors)])
            repeat_rate = np.count_nonzero(np.diff(words[row]) == 0) / length
            pooled[row] = np.concatenate(
                [mean, std, shape_sum / length, log_counts, [repeat_rate]]
            )
        return pooled


def word_and_shape_slots(texts: pa.Array, word_slots: int) -> tuple[Ragged, Ragged]:
    """Map each word of each text to its word slot and shape slot in the embedding table."""
    words = split_words(texts, CASE_SENSITIVE_TABLE)
    hashed_slots = _SHAPE_SLOTS + ((words.hashes.values >> 32) * word_slots >> 32).view(
        np.int64
    )
    first_class = _CHAR_CLASS_BY_BYTE[words.text.values[words.starts]]
    last_class = _CHAR_CLASS_BY_BYTE[words.text.values[words.ends - 1]]
    shape_slots = (first_class * 8 + last_class) * 4 + np.minimum(
        (words.ends - words.starts) // 4, 3
    )
    return Ragged(hashed_slots, words.hashes.bounds), Ragged(
        shape_slots, words.hashes.bounds
    )


def index_vectors(n_slots: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the axes of the +1 and the -1 in each slot's index vector. The two axes always differ."""
    random_ints = (hash_multipliers(n_slots) >> 8).view(np.int64)
    positive_axes = random_ints % dimensions
    return (
        positive_axes,
        (positive_axes + 1 + random_ints // dimensions % (dimensions - 1)) % dimensions,
    )


def add_context_vectors(sums: np.ndarray, slots: Ragged, window: int) -> None:
    """Add to each word's row of ``sums`` the index vectors of words within ``window`` positions in the same text."""
    (positive_axes, negative_axes), flat_sums, rows = (
        index_vectors(*sums.shape),
        sums.reshape(-1),
        slots.rows,
    )
    for distance in range(1, window + 1):
        same_text = rows[:-distance] == rows[distance:]
        left = slots.values[:-distance][same_text]
        right = slots.values[distance:][same_text]
        for word, neighbour in ((left, right), (right, left)):
            np.add.at(flat_sums, word * sums.shape[1] + positive_axes[neighbour], 1)
            np.add.at(flat_sums, word * sums.shape[1] + negative_axes[neighbour], -1)
