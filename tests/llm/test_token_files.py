import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from backglance.llm import encoding
from backglance.llm.grammar import MIN_PAIR_FREQUENCY, Grammar
from backglance.llm.token_files import TokenFiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    join_words,
    get_tokenizer_path,
)
from tests.support import get_query_plan, collect_rows

EDGE_CASE_FRAGMENTS = [*"aZ7's., \n\r\té漢🙂\x1c\x00", "  ", "<|endoftext|>"]
UNICODE_SPACES = ["\x85", "\xa0", " ", "᠎", " ", " ", " ", "　", "﻿"]


@pytest.fixture(scope="module")
def definition():
    return Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 30)),
        min_size=1,
    ),
    st.data(),
)
def test_deserialized_grammar_decodes_any_range(runs, data):
    ids = np.array(
        [token_id for phrase, repeats in runs for token_id in phrase * repeats]
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    grammar = Grammar.from_bytes(*Grammar.of(ids).to_bytes())
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("alphabet", [1, 200, 49_000, 70_000])
def test_grammar_compresses_repeats_for_any_alphabet_size(alphabet):
    ids = np.tile(
        np.random.default_rng(0).permutation(alphabet), max(8, 4000 // alphabet)
    )
    grammar = Grammar.from_bytes(*Grammar.of(ids).to_bytes())
    assert np.array_equal(grammar.decode(0, len(ids)), ids)
    assert len(grammar.sequence) < (0.7 if alphabet == 49_000 else 0.01) * len(ids)


@pytest.mark.parametrize(
    "repeat", [np.arange(500), np.random.default_rng(1).permutation(500)]
)
def test_rare_long_repeat_compresses_to_single_rule(repeat):
    fillers = np.random.default_rng(0).integers(
        500, 30_000, (MIN_PAIR_FREQUENCY, 40_000)
    )
    ids = np.concatenate([part for filler in fillers for part in (filler, repeat)])
    grammar = Grammar.of(ids)
    assert np.array_equal(grammar.decode(0, len(ids)), ids)
    assert (
        grammar.lengths.max() == len(repeat)
        and len(grammar.sequence) == fillers.size + MIN_PAIR_FREQUENCY
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 30)),
        min_size=1,
    )
)
def test_remaining_pairs_are_below_min_frequency(runs):
    grammar = Grammar.of(
        np.array(
            [token_id for phrase, repeats in runs for token_id in phrase * repeats]
        )
    )
    sequence = "".join(map(chr, grammar.sequence))
    assert all(
        sequence.count(sequence[i : i + 2]) < MIN_PAIR_FREQUENCY
        for i in range(len(sequence) - 1)
    )


def test_more_frequent_overlapping_pair_is_replaced_first():
    ids = [
        token_id for n in range(10) for token_id in (1, 2, 3, 100 + n, 2, 3, 200 + n)
    ]
    grammar = Grammar.of(np.array(ids))
    assert grammar.alphabet[grammar.rules[0]].tolist() == [
        2,
        3,
    ] and grammar.lengths.tolist() == [2, 3]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS + UNICODE_SPACES)).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_word_encoder_matches_reference_tokenizer(definition, library_ids, texts):
    encoder = encoding.build_encoder(definition)
    assert isinstance(encoder, encoding.WordEncoder)
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == list(map(library_ids, texts))


def test_cache_overflow_does_not_change_token_ids(definition, library_ids, monkeypatch):
    monkeypatch.setattr(encoding, "_SLOT_BITS", 4)
    monkeypatch.setattr(encoding, "_REMEMBERED_IDS", 700)
    encoder = encoding.WordEncoder(definition)
    for text in (join_words(generate_words(n, 50 * (n % 5), 300)) for n in range(20)):
        assert encoder.encode(pa.array([text])).values.tolist() == library_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Hello,  World.\nAgain", ""]
    encoded = encoding.build_encoder(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoded] == [result.ids for result in expected]


def test_token_files_round_trip_documents_in_order(
    spark, tmp_path, library_ids, many_partitions
):
    docs = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (7, "a tie"),
        (7, "a tie"),
        (7, "b tie"),
    ]
    docs += [(10 + 3 * n, join_words(generate_words(n, 5 * n, 300))) for n in range(80)]
    docs += [(2**40, join_words(generate_words(0, 250_000, 900)))]
    ids = [[*library_ids(text), 9] for _, text in docs]
    expected = list(
        zip([doc_id for doc_id, _ in docs], accumulate(map(len, ids), initial=0), ids)
    )

    files = TokenFiles(spark, str(tmp_path))
    files.write(
        table(spark, docs[::-1]),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=9,
        shard_tokens=1500,
    )
    assert collect_rows(files.documents().orderBy("start")) == expected
    checksums = [
        (doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for doc_id, start, tokens in expected
    ]
    assert collect_rows(files.checksums().orderBy("start")) == checksums
    for target_id in (7, 8, 130):
        assert collect_rows(files.documents(target_id)) == [
            row for row in expected if row[0] == target_id
        ]
    metric_exprs = (
        "count(*)",
        "count(DISTINCT part)",
        "sum(length(sequence)) / sum(n_tokens)",
    )
    n_shards, n_parts, bytes_per_id = files.shards().selectExpr(*metric_exprs).first()
    assert n_shards > n_parts > 1 and bytes_per_id < 1.2


def test_empty_input_writes_readable_files(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(table(spark, []), get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    assert files.checksums().count() == 0


def test_span_reads_across_documents_shards_and_partitions(
    spark, tmp_path, many_partitions
):
    files = TokenFiles(spark, str(tmp_path / "tokens"))
    docs = table(spark, [(n, f"number {n} " * (n % 30)) for n in range(200)])
    files.write(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0, shard_tokens=300
    )
    corpus = [
        token for _, _, ids in sorted(collect_rows(files.documents())) for token in ids
    ]
    size = len(corpus)
    for start, end in [
        (0, 1),
        (-5, 40),
        (290, 2500),
        (size - 1, size + 9),
        (size, size + 9),
        (70, 70),
        (-9, 0),
    ]:
        chunks = sorted(collect_rows(files.span(start, end)))
        indexed_tokens = [
            (offset + i, token) for offset, ids in chunks for i, token in enumerate(ids)
        ]
        assert indexed_tokens == list(enumerate(corpus))[max(start, 0) : end]
    assert "LessThanOrEqual(part,0)" in get_query_plan(files.span(0, 1))


def test_trailing_whitespace_is_encoded_independently_of_next_text(
    definition, library_ids
):
    texts = ["\n\n", "0", "", "a  ", "b.", "c\n\n", " d"]
    encoded = encoding.build_encoder(definition).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == list(map(library_ids, texts))
