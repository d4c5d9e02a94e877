import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from backglance.llm.near_duplicates import (
    MinHash,
    _build_candidate_groups,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_words,
    shingle_set,
    find_connected_components,
    table,
    join_words,
)
from tests.support import collect_rows


def brute_force_near_duplicates(docs, shingle_size):
    shingles = {doc_id: shingle_set(text, shingle_size) for doc_id, text in docs}
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 0
        < 80 * len(shingles[a] | shingles[b])
        <= 100 * len(shingles[a] & shingles[b])
    ]
    return sorted(
        (n, len(shingles[n]), component_id, n == component_id)
        for n, component_id in find_connected_components(shingles, edges).items()
    )


@pytest.mark.parametrize(
    "minhash", [MinHash(shingle_words=4), MinHash(block_shingles=2500)]
)
def test_clusters_match_brute_force(spark, minhash):
    rng = random.Random(0)
    base = generate_words(1, 150)
    boilerplate = generate_words(2, 70)
    long_doc = generate_words(3, 400)
    texts = [
        join_words(replace_words(base, rng.sample(range(150), rng.randint(1, 5)), n))
        for n in range(120)
    ]
    texts += [
        join_words(boilerplate, generate_words(100 + n, rng.randint(2, 60)))
        for n in range(120)
    ]
    texts += [join_words(long_doc[start : start + 100]) for start in range(0, 300, 8)]
    texts += [join_words(generate_words(4, 30))] * 20 + [
        join_words(generate_words(4, 30)).upper(),
        "É b",
        "é B",
        "é\tb",
        "a b c",
        "a b c d",
    ]
    texts += [
        join_words(generate_words(5, 60_000)),
        join_words(generate_words(5, 55_000)),
        join_words(generate_words(5, 30_000), generate_words(6, 30_000)),
    ]
    texts += EDGE_CASE_TEXTS * 2
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters = cluster_near_duplicates(table(spark, docs), minhash)
    assert sorted(collect_rows(clusters)) == brute_force_near_duplicates(
        docs, minhash.shingle_words
    )


def test_clusters_pair_at_threshold_when_dissimilar_documents_sort_first_in_its_buckets(
    spark,
):
    words = generate_words(7, 104)
    dissimilar_docs = [
        (n, join_words(words, generate_words(20 + n, 40))) for n in range(40)
    ]
    docs = [
        *dissimilar_docs,
        (100, join_words(words)),
        (101, join_words(words[:84])),
        (102, join_words(words[21:])),
    ]
    clusters = {
        row[0]: row[2]
        for row in collect_rows(cluster_near_duplicates(table(spark, docs)))
    }
    assert clusters == {n: n for n, _ in docs} | {101: 100}


def test_templated_documents_are_candidates_only_if_threshold_is_reachable(spark):
    template = generate_words(9, 104)
    unique_word_counts = {0: 12, 1: 13} | dict.fromkeys(range(2, 300), 14)
    docs = [
        (n, join_words(template, generate_words(1000 + n, count, 10**9)))
        for n, count in unique_word_counts.items()
    ]
    candidates = _build_candidate_groups(
        table(spark, docs).selectExpr("doc_id", "text", "doc_id as component"),
        MinHash(),
    )
    assert sorted(row[0] for row in collect_rows(candidates)) == [0, 1]
    negated_id_docs = [(-n, text) for n, text in docs]
    assert collect_rows(
        cluster_near_duplicates(table(spark, negated_id_docs)).filter("NOT kept")
    ) == [(0, 112, -1, False)]


def test_lsh_miss_rate_matches_theoretical_probability():
    minhash = MinHash(shingle_words=1)
    pairs = [
        (generate_words(n, 80, 10**9), generate_words(n, 120, 10**9)[20:])
        for n in range(1500)
    ]
    half_keys = minhash.half_keys(
        minhash.sets(pa.array([join_words(words) for pair in pairs for words in pair]))
    )
    miss_rate = np.mean((half_keys[::2] == half_keys[1::2]).sum(axis=1) < 2)
    assert miss_rate == pytest.approx(minhash.miss_probability(0.5), abs=0.04)
    assert MinHash().miss_probability(0.8) < 2e-5


def test_keeps_null_ids_and_treats_duplicate_ids_as_one_document(spark):
    text = join_words(generate_words(8, 40))
    docs = table(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, f"{text} more"),
            (3, None),
            (4, "a"),
            (4, "b"),
        ],
    )
    assert sorted(row[::2] for row in collect_rows(cluster_near_duplicates(docs))) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[0] or 0 for row in collect_rows(deduplicated)) == [
        0,
        1,
        1,
        3,
        4,
        4,
    ]


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(table(spark, [])).count() == 0
