import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from backglance.llm.mixing import Mixture, allocate_quotas
from tests.llm.support import EDGE_CASE_TEXTS, table, words_of
from tests.support import collect_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "web": 2,
    "books": 5,
    "rare": 5,
    None: 1,
    "absent": 9,
    "blank": 1,
    "unwanted": 0,
}


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(0)
    sources = (
        ["web"] * 1500
        + ["books"] * 600
        + ["rare"] * 20
        + [None] * 200
        + ["unwanted", "unlisted"] * 5
    )
    rows = [
        (n, "w " * rng.choice([2, 10, 50]), source) for n, source in enumerate(sources)
    ]
    return (
        rows
        + [(-1 - n, text, "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(9000, None, "blank")]
    )


def test_redistributes_excess_quota_from_capped_sources():
    quotas = allocate_quotas(
        {"a": 10, "b": 50, "c": 940, "d": 0},
        {"a": 5, "b": 2, "c": 1, "d": 5},
        1000,
        max_copies=3,
    )
    assert quotas == {"a": 30, "b": 150, "c": 820, "d": 0}
    assert allocate_quotas({"a": 10, "b": 10}, {"a": 3, "b": 1}, 20, 3) == {
        "a": 15,
        "b": 5,
    }
    assert allocate_quotas({"a": 10}, {"a": 1}, 500, 3) == {"a": 30}


@pytest.mark.parametrize("length_bias", [0, 1])
def test_sample_is_prefix_of_full_pareto_ranking(spark, docs, length_bias):
    plan = Mixture(
        table(spark, docs, DOCUMENT_SCHEMA), WEIGHTS, length_bias=length_bias, seed=5
    ).plan()
    rows = plan.withColumn("bits", F.xxhash64(F.lit(5), "doc_id", "size")).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words_of(text)) for doc_id, text, _ in docs
    }
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in WEIGHTS
        if source != "absent"
    }
    for source, quota in allocate_quotas(
        sizes, WEIGHTS, sum(sizes.values()), 3
    ).items():
        source_rows = [row for row in rows if row.source == source and row.size]
        full_copies, remaining = divmod(quota, sizes[source] or 1)
        rate = remaining / (
            sum(row.size ** (1 + length_bias) for row in source_rows) or 1
        )

        def compute_pareto_rank(row):
            uniform_draw = (row.bits % 2**64) / 2**64
            inclusion_prob = min(rate * row.size**length_bias, 1 - 1e-15)
            return (
                uniform_draw
                / (1 - uniform_draw)
                * (1 - inclusion_prob)
                / (inclusion_prob or 1)
            )

        for row in sorted(source_rows, key=compute_pareto_rank):
            assert (row.source_size, row.target, row.copies) == (
                sizes[source],
                quota,
                full_copies + (row.size / 2 <= remaining),
            )
            remaining -= row.size
        assert abs(sum(row.taken for row in source_rows) - quota) <= 25
    assert max(row.copies for row in rows) == 3 and not any(
        row.copies for row in rows if row.source == "unlisted"
    )


def test_inclusion_probability_is_proportional_to_document_size(spark):
    rows = [(n, "w " * (1 + n % 3), "web") for n in range(9000)]
    plan = Mixture(
        table(spark, rows, DOCUMENT_SCHEMA), {"web": 1}, scale=0.7, length_bias=1
    ).plan()
    assert dict(collect_rows(plan.groupBy("size").avg("copies"))) == pytest.approx(
        {1: 0.3, 2: 0.6, 3: 0.9}, abs=0.03
    )


def test_mixture_replicates_rows_as_planned_regardless_of_partitioning(spark, docs):
    df = table(
        spark,
        [*docs, *docs[:50], (None, "no id", "books"), (9001, "w " * 30_000, "web")],
        DOCUMENT_SCHEMA,
    )
    mixed = Mixture(df, WEIGHTS).documents()
    planned_copies = Counter()
    for doc_id, copies in collect_rows(
        Mixture(df.repartition(7), WEIGHTS).plan().select("doc_id", "copies")
    ):
        planned_copies[doc_id] += copies
    assert mixed.columns == df.columns and mixed.subtract(df).isEmpty()
    assert Counter(row[0] for row in collect_rows(mixed)) == +planned_copies


def test_handles_empty_input_and_rejects_negative_weights(spark):
    mixture = Mixture(table(spark, [], DOCUMENT_SCHEMA), WEIGHTS)
    assert mixture.plan().count() == mixture.documents().count() == 0
    with pytest.raises(ValueError):
        Mixture(table(spark, [], DOCUMENT_SCHEMA), {"web": -1})
