import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backglance.llm.decontamination import (
    find_benchmark_matches,
    score_contamination,
    decontaminate,
    greedy_string_tiling,
)
from backglance.llm.words import splitmix64
from backglance.sources.storage import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_words,
    table,
    join_words,
)
from tests.support import collect_rows

ITEM = generate_words(1, 40)
OTHER_ITEM = generate_words(2, 20)
BENCHMARK_ITEMS = [
    (1, join_words(ITEM)),
    (1, join_words(ITEM)),
    (None, join_words(OTHER_ITEM)),
    (3, "too short"),
    (4, None),
    (5, ""),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    for length in range(len(item), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == doc[doc_start : doc_start + length]
                ):
                    (
                        item[item_start : item_start + length],
                        doc[doc_start : doc_start + length],
                    ) = ["item"] * length, ["doc"] * length
                    tiles.append((item_start, doc_start, length))
    return tiles


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiling_selects_longest_matches_first(item, doc, min_match):
    hashed = (splitmix64(np.array(words, np.uint64)) for words in (item, doc))
    assert greedy_string_tiling(*hashed, min_match) == brute_force_tiles(
        item, doc, min_match
    )


@pytest.mark.parametrize("index_bytes", [150, 1 << 20])
def test_detects_copied_reordered_and_edited_items_without_false_positives(
    spark, index_bytes
):
    contaminated = {
        1: join_words(generate_words(10, 200_000), ITEM),
        2: join_words(
            ITEM[30:],
            generate_words(11, 9),
            ITEM[:10],
            generate_words(12, 9),
            ITEM[10:30],
        ),
        3: ", ".join(ITEM).upper(),
        4: join_words(replace_words(ITEM, [7, 15, 23, 31], "x")),
        5: join_words(ITEM[:20]),
        6: join_words(OTHER_ITEM, ITEM[:30]),
    }
    near_misses = [
        join_words(ITEM[:19]),
        join_words(ITEM[:10] * 5),
        join_words(ITEM[::-1]),
        "too short",
        *EDGE_CASE_TEXTS,
    ]
    docs = table(
        spark,
        [
            *contaminated.items(),
            (2, contaminated[2]),
            (None, contaminated[3]),
            *enumerate(near_misses, 100),
        ],
    )
    actual = sorted(
        collect_rows(
            score_contamination(
                docs, create_benchmark_df(spark), index_bytes=index_bytes
            )
        )
    )
    assert actual[:6] == [
        (1, True, 1, 1.0, 1),
        (2, True, 1, 1.0, 1),
        (3, True, 1, 1.0, 1),
        (4, True, 1, 0.9, 1),
        (5, True, 1, 0.5, 1),
        (6, True, 2, 1.0, None),
    ]
    assert actual[6:] == [
        (100 + n, False, 0, 0.0, None) for n in range(len(near_misses))
    ]


def test_tiles_report_match_offsets_and_lengths(spark):
    docs = table(spark, [(1, join_words(["intro"], ITEM[25:], ["and"], ITEM[:25]))])
    assert find_benchmark_matches(docs, create_benchmark_df(spark)).first().tiles == [
        (0, 17, 25),
        (25, 1, 15),
    ]


def test_decontamination_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs = table(
        spark,
        [(1, join_words(ITEM)), (2, "clean"), (2, "clean"), (None, "no id"), (3, None)],
    )
    clean_docs = decontaminate(docs, create_benchmark_df(spark))
    assert clean_docs.columns == docs.columns and sorted(
        row[0] or 0 for row in collect_rows(clean_docs)
    ) == [0, 2, 2, 3]
    assert decontaminate(docs, create_benchmark_df(spark, [])).count() == 5
    assert (
        score_contamination(table(spark, []), create_benchmark_df(spark)).count() == 0
    )
