"""Count the word pieces in a text in linear time, without materializing the pieces.

Greedy longest-match tokenization normally backtracks after every piece. Here each node of the vocabulary trie has a
failure link, followed when the next byte has no edge. It gives the number of pieces completed at that point and the
node for the remaining suffix. No byte is consumed twice.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from backglance.llm.tasks import map_blocks
from backglance.llm.words import SPACE, CASE_SENSITIVE_TABLE, Ragged, split_words

# Reserved nodes: an out-of-vocabulary word, the boundary between two pieces, and the start of a word.
_UNKNOWN, _ROOT, _WORD_START = 0, 1, 2
# Words up to this many bytes take the vectorized path. Longer ones would stall the rest of the batch.
_SHORT_WORD_BYTES = 64


class PieceCounter:
    """Automaton that counts word pieces for a vocabulary. Word-initial pieces must have a leading space."""

    def __init__(self, pieces: Iterable[str]):
        children, terminal_nodes = _build_trie(pieces)
        self._failure, self._popped = _build_failure_links(children, terminal_nodes)
        self._base, self._owner, self._target = _build_edge_table(children)

    @classmethod
    def from_wordpiece(
        cls, vocabulary: Iterable[str], subword_prefix: str = "##"
    ) -> "PieceCounter":
        """Build a counter from WordPiece entries such as ``un`` and ``##able``."""
        entries = (entry for entry in vocabulary if entry)
        return cls(
            (
                entry[len(subword_prefix) :]
                if entry.startswith(subword_prefix)
                else f" {entry}"
            )
            for entry in entries
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "PieceCounter":
        """Build a counter from the text pieces of a SentencePiece model, which marks word starts with U+2581."""
        model = SentencePieceProcessor(model_file=model_file)
        piece_ids = (
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        )
        return cls(
            model.id_to_piece(piece_id).replace("▁", " ") for piece_id in piece_ids
        )

    def count(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the piece count of each word ``data[start:end]``, or 0 if the vocabulary cannot tokenize it."""
        counts = np.zeros(len(starts), np.int64)
        is_short = ends - starts <= _SHORT_WORD_BYTES
        counts[is_short] = self._count_together(
            np.append(data, np.uint8(SPACE)), starts[is_short], ends[is_short]
        )
        for word_idx in np.flatnonzero(~is_short):
            counts[word_idx] = self._count_alone(
                data[starts[word_idx] : ends[word_idx]].tobytes()
            )
        return counts

    def _count_together(
        self, data: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count pieces in vectorized steps, where each active word consumes a byte or follows a failure link."""
        word_idx, counts = np.arange(len(positions)), np.zeros(len(positions), np.int64)
        nodes, n_pieces = np.full(len(positions), _WORD_START), np.zeros(
            len(positions), np.int64
        )
        while len(word_idx):
            slots = self._base[nodes] + data[positions]
            has_edge = (self._owner[slots] == nodes) & (positions < ends)
            n_pieces += self._popped[nodes] * ~has_edge
            nodes, positions = (
                np.where(has_edge, self._target[slots], self._failure[nodes]),
                positions + has_edge,
            )
            is_complete = (nodes == _ROOT) & (positions == ends)
            counts[word_idx[is_complete]] = n_pieces[is_complete]
            active = np.flatnonzero(~is_complete & (nodes != _UNKNOWN))
            word_idx, nodes, n_pieces, positions, ends = (
                arr[active] for arr in (word_idx, nodes, n_pieces, positions, ends)
            )
        return counts

    def _count_alone(self, word: bytes) -> int:
        node, n_pieces, position = _WORD_START, 0, 0
        while node != _UNKNOWN and (node, position) != (_ROOT, len(word)):
            if (
                position < len(word)
                and self._owner[slot := self._base[node] + word[position]] == node
            ):
                node, position = self._target[slot], position + 1
            else:
                node, n_pieces = self._failure[node], n_pieces + self._popped[node]
        return 0 if node == _UNKNOWN else n_pieces


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Words are split on ASCII whitespace. A word that the vocabulary cannot tokenize counts as one unknown token. Null
    and blank texts count as 0; texts and words are never truncated. Duplicate rows and rows with a null id are counted
    like any other, and empty input returns no rows.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_block(block: pa.RecordBatch) -> list:
        words = split_words(block["text"], CASE_SENSITIVE_TABLE)
        encoded = pa.array(words.hashes.values).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[codes] = np.arange(len(codes))
        n_pieces = broadcast_counter.value.count(
            words.text.values, words.starts[unique_idx], words.ends[unique_idx]
        )[codes]
        n_known, n_unknown = (
            Ragged(values, words.hashes.bounds).sums()
            for values in (n_pieces, n_pieces == 0)
        )
        return [block["doc_id"], words.hashes.lengths, n_known + n_unknown, n_unknown]

    texts_df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_blocks(
        texts_df,
        count_block,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )


def _build_trie(pieces: Iterable[str]) -> tuple[list[dict[int, int]], set[int]]:
    children = [{}, {SPACE: _WORD_START}, {}]
    terminal_nodes = set()
    for piece in pieces:
        node = _ROOT
        for byte in piece.encode():
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)
    return children, terminal_nodes


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's failure link and the number of pieces emitted when following it."""
    failure_links = [_UNKNOWN] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _ROOT, 1
                continue
            fallback = failure_links[parent]
            n_pieces = pop_counts[parent]
            while fallback != _UNKNOWN and byte not in children[fallback]:
                fallback, n_pieces = (
                    failure_links[fallback],
                    n_pieces + pop_counts[fallback],
                )
            failure_links[node], pop_counts[node] = (
                children[fallback].get(byte, _UNKNOWN),
                n_pieces,
            )
    return np.array(failure_links), np.array(pop_counts)


def _build_edge_table(
    children: list[dict[int, int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the trie into arrays. Slot ``base[node] + byte`` holds the edge for ``byte`` if ``node`` owns it."""
    padding = [-1] * 256
    base = [0] * len(children)
    owner = list(padding)
    target = list(padding)
    for node, edges in enumerate(children):
        if edges:
            base[node] = len(owner) - min(edges)
            byte_range = range(min(edges), max(edges) + 1)
            owner += [node if byte in edges else -1 for byte in byte_range]
            target += [edges.get(byte, -1) for byte in byte_range]
    return np.array(base), np.array(owner + padding), np.array(target + padding)
