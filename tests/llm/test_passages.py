import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backglance.llm.compact_windows import build_compact_windows, build_signature_cells
from backglance.llm.passages import (
    PassageSearch,
    remove_passages,
    find_repeated_passages,
)
from backglance.llm.words import Ragged, hash_multipliers, prefix_sums, splitmix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_words,
    table,
    join_words,
)
from tests.support import collect_rows

TOKEN_ROWS_STRATEGY = st.lists(st.lists(st.integers(1, 12), max_size=30), max_size=4)


def build_token_hashes(rows):
    values = splitmix64(np.array([token for row in rows for token in row], np.uint64))
    return Ragged(values, prefix_sums(np.array(list(map(len, rows)), np.int64)))


def get_shingle_starts(tokens, width):
    return [
        start
        for row_start, row_end in zip(tokens.bounds, tokens.bounds[1:])
        for start in range(row_start, row_end - width + 1)
    ]


def collect_matched_texts(spark, docs, search=PassageSearch()):
    texts = dict(docs)
    matches = collect_rows(find_repeated_passages(table(spark, docs), search))
    return sorted(
        (doc_id, texts[doc_id].encode()[start:end].decode(), *rest)
        for doc_id, start, end, *rest in matches
    )


def collect_matched_word_positions(spark, docs, search=PassageSearch()):
    texts = dict(docs)
    matches = collect_rows(find_repeated_passages(table(spark, docs), search))
    assert all(
        source_id < doc_id and similarity >= search.threshold
        for doc_id, _, _, source_id, similarity in matches
    )
    spans = [
        (doc_id, texts[doc_id].count(" ", 0, start), texts[doc_id].count(" ", 0, end))
        for doc_id, start, end, *_ in matches
    ]
    return {
        (doc_id, position)
        for doc_id, first, last in spans
        for position in range(first, last + 1)
    }


def brute_force_repeated_words(docs):
    """Find the words in 50-word spans similar to a span of an earlier document, by brute force.

    Return two sets of (doc_id, word position). The first covers only spans whose first and last
    shingles both occur in the matching span. The second covers all similar spans.
    """
    earlier_spans, required, allowed = [], set(), set()
    for doc_id, text in sorted(docs):
        shingles = list(zip(*(text.split()[offset:] for offset in range(5))))
        spans = [
            set(shingles[start : start + 46]) for start in range(len(shingles) - 45)
        ]
        candidates = [
            other for other in earlier_spans if not other.isdisjoint(shingles)
        ]
        for start, span in enumerate(spans):
            matches = [
                other
                for other in candidates
                if len(span & other) / len(span | other) >= 0.8
            ]
            positions = {(doc_id, start + offset) for offset in range(50)}
            if matches:
                allowed |= positions
            if any(
                {shingles[start], shingles[start + 45]} <= other for other in matches
            ):
                required |= positions
        earlier_spans += spans
    return required, allowed


@settings(deadline=None)
@given(TOKEN_ROWS_STRATEGY, st.integers(1, 8))
def test_each_long_span_is_in_exactly_one_window_centred_on_its_min_hash(rows, width):
    tokens = build_token_hashes(rows)
    windows = list(zip(*build_compact_windows(tokens, width)))
    for length in (width, width + 3):
        for start in get_shingle_starts(tokens, length):
            (centre,) = [
                centre
                for first, centre, end in windows
                if first <= start <= centre < start + length <= end
            ]
            assert tokens.values[centre] == tokens.values[start : start + length].min()


@settings(deadline=None)
@given(TOKEN_ROWS_STRATEGY, st.integers(1, 8))
def test_spans_share_signature_iff_min_hashes_match(rows, width):
    tokens = build_token_hashes(rows)
    cells = zip(*build_signature_cells(tokens, width, bands=1, band_hashes=3))
    span_signatures = [
        (start, signature)
        for signature, first, last in cells
        for start in range(first, last + 1)
    ]
    assert [start for start, _ in span_signatures] == get_shingle_starts(tokens, width)
    min_hashes = [
        tuple(
            np.outer(hash_multipliers(3), tokens.values[start : start + width]).min(
                axis=1
            )
        )
        for start, _ in span_signatures
    ]
    signatures = [signature for _, signature in span_signatures]
    assert (
        len(set(min_hashes))
        == len(set(signatures))
        == len(set(zip(min_hashes, signatures)))
    )


def test_finds_exact_and_near_duplicates_and_ignores_short_or_dissimilar_passages(
    spark,
):
    passage = generate_words(1, 200)
    min_length_passage = generate_words(2, 50)
    too_short = generate_words(3, 49)
    docs = [
        (
            1,
            join_words(
                generate_words(10, 30),
                passage,
                generate_words(11, 60),
                min_length_passage,
                generate_words(12, 60),
                too_short,
            ),
        ),
        (
            2,
            join_words(
                ["é漢"], generate_words(13, 150_000), passage, generate_words(14, 5)
            ),
        ),
        (
            3,
            join_words(
                generate_words(15, 70), min_length_passage, generate_words(16, 70)
            ).upper(),
        ),
        (4, join_words(generate_words(17, 70), replace_words(passage[:90], [45], "x"))),
        (5, join_words(generate_words(18, 70), too_short, generate_words(19, 70))),
        (6, join_words(replace_words(passage, range(0, 200, 12), "y"))),
        (7, join_words(generate_words(20, 80), generate_words(20, 80))),
        (8, "la " * 20_000),
        (9, join_words(["la"] * 60)),
        (None, join_words(passage)),
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
    ]
    assert collect_matched_texts(spark, [*docs, docs[0], docs[2]]) == [
        (2, join_words(passage), 1, 1.0),
        (3, join_words(min_length_passage).upper(), 1, 1.0),
        (4, join_words(replace_words(passage[:90], [45], "x")), 1, 81 / 91),
        (9, join_words(["la"] * 60), 8, 1.0),
    ]


def test_finds_all_exact_duplicates_among_partial_copies(spark):
    rng, width = random.Random(0), 12
    phrases = [generate_words(n, rng.randint(3, 11), 40) for n in range(12)]
    docs = [
        (n, join_words(*rng.choices(phrases, k=rng.randint(1, 9)))) for n in range(150)
    ]
    seen, expected = {}, set()
    for doc_id, text in docs:
        words = list(re.finditer(r"\S+", text))
        for span in zip(*(words[offset:] for offset in range(width))):
            if seen.setdefault(tuple(word[0] for word in span), doc_id) < doc_id:
                expected |= {
                    (doc_id, byte) for byte in range(span[0].start(), span[-1].end())
                }
    matches = collect_rows(
        find_repeated_passages(
            table(spark, docs), PassageSearch(width, shingle_words=2, threshold=1)
        )
    )
    assert {
        (doc_id, byte)
        for doc_id, start, end, *_ in matches
        for byte in range(start, end)
    } >= expected


def test_recall_is_high_for_min_length_passages_at_threshold(spark):
    originals = [
        (
            n,
            join_words(
                generate_words(1000 + n, 40),
                generate_words(n, 50),
                generate_words(2000 + n, 40),
            ),
        )
        for n in range(200)
    ]
    copies = [
        (
            500 + n,
            join_words(
                generate_words(3000 + n, 40),
                replace_words(generate_words(n, 50), [10 + n % 30], n),
            ),
        )
        for n in range(200)
    ]
    matches = collect_matched_texts(spark, originals + copies)
    assert len(matches) >= 180 and all(
        doc_id == 500 + source_id for doc_id, _, source_id, _ in matches
    )


def test_finds_similar_spans_when_document_similarity_is_below_threshold(spark):
    originals = {step: generate_words(step, 500) for step in (30, 33, 37, 40)}
    docs = [(step, join_words(words)) for step, words in originals.items()]
    docs += [
        (100 + step, join_words(replace_words(words, range(step - 1, 500, step), "x")))
        for step, words in originals.items()
    ]
    required, allowed = brute_force_repeated_words(docs)
    assert (
        len(required) > 1900
        and required <= collect_matched_word_positions(spark, docs) <= allowed
    )


@pytest.mark.parametrize("tiling", [{}, {"block_variants": 1}])
def test_earlier_less_similar_variant_does_not_mask_duplicates(spark, tiling):
    search = PassageSearch(**tiling)
    passages = list(enumerate(generate_words(n, 60) for n in range(100)))
    originals = [(n, join_words(words)) for n, words in passages]
    variants = [
        (100 + n, join_words(replace_words(words, [20], "x"))) for n, words in passages
    ]
    variants += [
        (200 + n, join_words(replace_words(words, [10, 30], "y")))
        for n, words in passages
    ]
    variants += [
        (300 + n, join_words(replace_words(words, [20, 40], "x")))
        for n, words in passages
    ]
    baseline = collect_matched_word_positions(spark, variants, search)
    actual = collect_matched_word_positions(spark, originals + variants, search)
    assert len({n for n, _ in baseline}) >= 95 and {n for n, _ in baseline} <= {
        n for n, _ in actual
    }
    assert actual <= brute_force_repeated_words(originals + variants)[1]


def test_removal_preserves_first_occurrence_and_unmatched_text(spark):
    first = join_words(generate_words(1, 60))
    second = join_words(generate_words(2, 60))
    rows = [
        (1, f"{first} or {second}"),
        (2, f"é {first} 漢 {second}\n🙂"),
        (3, first),
        (4, None),
        (None, first),
    ]
    docs = table(spark, rows)
    cleaned = remove_passages(
        docs, find_repeated_passages(docs, PassageSearch(threshold=1))
    )
    assert cleaned.columns == docs.columns
    assert dict(row[:2] for row in collect_rows(cleaned)) == dict(rows) | {
        2: "é  漢 \n🙂",
        3: "",
    }


def test_handles_empty_input_and_conflicting_texts_for_same_id(spark):
    assert find_repeated_passages(table(spark, [])).count() == 0
    text = join_words(generate_words(1, 300))
    docs = table(
        spark,
        [
            (1, text),
            (1, "short"),
            (2, text),
            (2, join_words(generate_words(2, 55))),
            (2, ""),
        ],
    )
    assert collect_rows(find_repeated_passages(docs)) == [(2, 0, len(text), 1, 1.0)]
