import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backglance.llm import tasks
from backglance.llm.components import connected_components
from backglance.llm.words import (
    LOWER_CASE_TABLE,
    CASE_SENSITIVE_TABLE,
    split_normalized_words,
    hash_shingles,
    split_words,
)
from backglance.sources.storage import create_small_dataframe
from tests.llm.support import shingle_set, find_connected_components, words_of
from tests.support import collect_rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé \n\x00 ") | st.text("ab", min_size=30), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], CASE_SENSITIVE_TABLE
    ).hashes
    assert hashes.lengths.tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashing_preserves_set_overlap(texts, width):
    hashed_sets = hash_shingles(
        split_words(pa.array(texts, pa.string()), LOWER_CASE_TABLE).hashes, width
    ).counted()[0]
    expected = [shingle_set(text, width) for text in texts]
    assert [len(np.intersect1d(a, b)) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in expected for b in expected
    ]


def test_normalized_words_ignore_unicode_case_and_punctuation():
    plain, punctuated = split_normalized_words(
        pa.array(["état ja 7 привет", "«ÉTAT»—Ja,7… ПРИВЕТ!"])
    ).hashes
    assert plain.tolist() == punctuated.tolist() and len(plain) == 4


def test_blocks_preserve_row_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(tasks, "BLOCK_BYTES", 10)
    texts = [None, "abc", "x" * 35, "", "abcdefgh", "abcdefgh", None]
    text_blocks = [
        block["text"].to_pylist()
        for block in tasks.blocks([pa.record_batch({"text": texts})])
    ]
    assert sum(text_blocks, []) == texts and len(text_blocks) > 2


@pytest.mark.parametrize("task_links", [40, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, task_links):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (7000, 7000),
        (2**62, -(2**62)),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges * 2, "x bigint, y bigint"), task_links
    )
    assert sorted(collect_rows(components_df)) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )
