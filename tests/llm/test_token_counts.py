import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from backglance.llm.token_counts import PieceCounter, count_tokens
from backglance.llm.words import CASE_SENSITIVE_TABLE, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    join_words,
    get_tokenizer_path,
    words_of,
)
from tests.support import collect_rows


def count_pieces_by_longest_match(word, pieces):
    remaining, count = f" {word}", 0
    while remaining:
        match_length = next(
            (
                length
                for length in range(min(len(remaining), 20), 0, -1)
                if remaining[:length] in pieces
            ),
            None,
        )
        if match_length is None:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


def count_tokens_per_word(counter, text):
    words = split_words(pa.array([text]), CASE_SENSITIVE_TABLE)
    return counter.count(words.text.values, words.starts, words.ends).tolist()


@settings(deadline=None, max_examples=400)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", " "]), st.text("abé", max_size=5)).map("".join),
        max_size=25,
    ),
    st.sets(st.sampled_from([" ", "a", "b", "é"])),
    st.lists(
        st.text("abé", min_size=1, max_size=12)
        | st.text("ab", min_size=70, max_size=90)
    ),
)
def test_automaton_counts_agree_with_greedy_longest_match(subwords, characters, words):
    pieces = subwords | characters
    assert count_tokens_per_word(PieceCounter(pieces), " ".join(words)) == [
        count_pieces_by_longest_match(word, pieces) for word in words
    ]


def test_wordpiece_distinguishes_initial_and_continuation_pieces():
    counter = PieceCounter.from_wordpiece(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert count_tokens_per_word(counter, "abcdz abcdx abcdy abcd b a") == [
        4,
        1,
        3,
        0,
        0,
        1,
    ]


def test_counts_tokens_in_full_documents_with_sentencepiece_vocabulary(spark):
    path = get_tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    pieces = {
        model.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(3 + 256, len(model))
    }
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "Unbelievable tokenisation, <s> \U000e0041!",
                join_words(generate_words(1, 200_000)),
            ],
            1,
        )
    ]
    docs += [(None, "no id"), (1, None)]
    doc_counts = [
        (
            doc_id,
            [count_pieces_by_longest_match(word, pieces) for word in words_of(text)],
        )
        for doc_id, text in docs
    ]
    expected = [
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in doc_counts
    ]

    counter = PieceCounter.from_sentencepiece(path)
    assert sorted(
        collect_rows(count_tokens(table(spark, docs), counter)), key=repr
    ) == sorted(expected, key=repr)
    assert count_tokens(table(spark, []), counter).count() == 0
