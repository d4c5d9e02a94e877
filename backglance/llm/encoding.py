"""Encode text as token ids with the ``tokenizers`` library, caching the result for each word."""

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from backglance.llm.words import (
    SPACE,
    Ragged,
    hash_bytes,
    concat_ranges,
    prefix_sums,
    text_bytes,
)

_SLOT_BITS = 22
_REMEMBERED_IDS = 8_000_000
_PIECES_PER_STRING = 500


def build_encoder(definition: str) -> "Encoder":
    """Build an encoder from a tokenizer's JSON definition, with word-level caching where supported."""
    return (
        WordEncoder(definition)
        if _supports_word_encoding(json.loads(definition))
        else Encoder(definition)
    )


class Encoder:
    """Encodes whole texts without adding special tokens, padding or truncating. Nulls are treated as empty text."""

    def __init__(self, definition: str):
        # Each task gets one core; Spark already uses the rest for other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> Ragged:
        token_ids = [
            self.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        list_array = pa.array(token_ids, pa.large_list(pa.int32()))
        return Ragged(list_array.values.to_numpy(), list_array.offsets.to_numpy())


class WordEncoder(Encoder):
    """Caching encoder for byte-level BPE that produces the same ids as ``Encoder`` several times faster.

    Text is split into pieces at boundaries that tokens never cross. Each piece's token ids are cached under its
    64-bit hash. The cache uses about 100 MB.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._slots = np.zeros(
            1 << _SLOT_BITS,
            [("key", np.uint64), ("first", np.int32), ("count", np.int32)],
        )
        self._ids = np.empty(_REMEMBERED_IDS, np.int32)
        self._used = 0

    def encode(self, texts: pa.Array) -> Ragged:
        text = text_bytes(texts)
        self._make_room(len(text.values))
        split_points = _find_split_points(text)
        keys = hash_bytes(text.values, split_points[:-1], split_points[1:])
        slots = (keys >> 64 - _SLOT_BITS).view(np.int64)
        entries = self._slots.take(slots)

        misses = np.flatnonzero(entries["key"] != keys)
        _, first_idx, inverse_idx = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_idx]
        bounds = self._remember(
            text.values,
            split_points[unique_misses],
            split_points[unique_misses + 1] - split_points[unique_misses],
        )
        new_entries = np.rec.fromarrays(
            [keys[unique_misses], bounds[:-1], np.diff(bounds)], self._slots.dtype
        )
        self._slots[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse_idx],
        )

        counts = entries["count"].astype(np.int64)
        ids = self._ids.take(concat_ranges(entries["first"], counts))
        return Ragged(
            ids, prefix_sums(counts)[np.searchsorted(split_points, text.bounds)]
        )

    def _make_room(self, ids: int) -> None:
        if self._used + ids > len(self._ids):
            self._slots[:] = 0
            self._ids, self._used = np.empty(max(ids, _REMEMBERED_IDS), np.int32), 0

    def _remember(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Encode and cache pieces, returning the cache offsets of their ids, derived from token byte lengths.

        A piece that starts a word can safely follow any other, so pieces are concatenated into long strings to avoid
        one tokenizer call per word.
        """
        pieces = Ragged(data[concat_ranges(starts, sizes)], prefix_sums(sizes))
        cache_start = self._used
        can_concat = (sizes > 1) & _is_word_start(
            data[starts], data.take(starts + 1, mode="clip")
        )
        can_concat[::_PIECES_PER_STRING] = False
        strings = Ragged(pieces.values, pieces.bounds[np.append(~can_concat, True)])
        for string in strings:
            (encoded,) = self.tokenizer.encode_batch_fast(
                [string.tobytes().decode()], add_special_tokens=False
            )
            self._ids[self._used : self._used + len(encoded)] = encoded.ids
            self._used += len(encoded)
        token_bounds = prefix_sums(
            self._token_bytes[self._ids[cache_start : self._used]]
        )
        return cache_start + np.searchsorted(token_bounds, pieces.bounds)


def _find_split_points(text: Ragged) -> np.ndarray:
    """Return offsets no token crosses: text boundaries, word starts, and between an ASCII letter and ``,`` or ``.``."""
    prev_lower = text.values[:-2] | 0x20
    current_byte = text.values[1:-1]
    next_byte = text.values[2:]
    ends_word = (
        ((current_byte == ord(",")) | (current_byte == ord(".")))
        & (prev_lower >= ord("a"))
        & (prev_lower <= ord("z"))
    )
    is_split_point = np.zeros(len(text.values) + 1, bool)
    is_split_point[1:-2] = _is_word_start(current_byte, next_byte) | ends_word
    # A word cannot start at a text's last byte, because the following byte belongs to the next text.
    is_split_point[text.bounds - 1] = False
    is_split_point[text.bounds] = True
    return np.flatnonzero(is_split_point)


def _is_word_start(current_byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    """Flag spaces and line feeds not followed by whitespace. Non-ASCII whitespace starts with byte C2, E1, E2 or E3."""
    next_is_non_space = (
        (next_byte > SPACE)
        & (next_byte != 0xC2)
        & ((next_byte < 0xE1) | (next_byte > 0xE3))
    )
    return ((current_byte == SPACE) | (current_byte == ord("\n"))) & next_is_non_space


def _supports_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no added token that could span a split point."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(_is_simple_added_token, definition.get("added_tokens", [])))
    )


def _is_simple_added_token(token: dict) -> bool:
    is_context_sensitive = any(map(token.get, ["lstrip", "rstrip", "single_word"]))
    return not is_context_sensitive and bool(
        re.fullmatch(r"[\w<>|/\[\]]+", token["content"], re.ASCII)
    )
