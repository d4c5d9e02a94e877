import random

import numpy as np
import pyarrow as pa
import pytest

from backglance.llm.learning import sample_labelled_texts, sigmoid
from backglance.llm.quality import Network, QualityClassifier, fit_temperature
from backglance.llm.word_vectors import WordVectors, index_vectors, word_and_shape_slots
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, table, join_words
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_text(seed):
    """Generate clean text for two in three seeds; otherwise deliberately corrupt it in one of three ways."""
    words = generate_words(seed, random.Random(seed).randint(20, 200), 2000)
    if seed % 3:
        return join_words(words)
    return [join_words(words[:3] * 30), "$$$ ".join(words), " | ".join(words)][
        seed % 9 // 3
    ]


def test_context_vectors_sum_neighbours_across_all_texts(spark):
    texts = [
        *(join_words(generate_words(n, n, 30)) for n in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    vectors = WordVectors.fit(
        table(spark, enumerate(texts)), dimensions=8, word_slots=64, window=2
    )
    sums, (positive_dims, negative_dims) = np.zeros(vectors.table.shape), index_vectors(
        *vectors.table.shape
    )
    for slots in (
        row
        for slot_rows in word_and_shape_slots(pa.array(texts), 64)
        for row in slot_rows
    ):
        for position, word in enumerate(slots):
            for neighbour in [
                *slots[max(position - 2, 0) : position],
                *slots[position + 1 : position + 3],
            ]:
                sums[word, [positive_dims[neighbour], negative_dims[neighbour]]] += [
                    1,
                    -1,
                ]
    damped = np.sign(sums) * np.sqrt(np.abs(sums))
    assert vectors.table * np.linalg.norm(
        damped, axis=1, keepdims=True
    ) == pytest.approx(damped, abs=1e-4)


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = inputs[:, 0] * inputs[:, 1] > 0
    assert (
        np.mean(
            (Network.fit(inputs[:2000], labels[:2000]).logits(inputs[2000:]) > 0)
            == labels[2000:]
        )
        > 0.95
    )


@pytest.mark.parametrize("overconfidence", [0.5, 3])
def test_temperature_scaling_corrects_miscalibrated_logits(overconfidence):
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(overconfidence * logits, labels) == pytest.approx(
        overconfidence, rel=0.06
    )


def test_classifies_held_out_documents_and_scores_edge_case_rows(spark):
    rows = [(n, generate_text(n)) for n in range(900)]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, generate_text(1)),
        rows[1],
    ]
    corrupted_tail_row = (
        2000,
        join_words(generate_words(1, 500, 2000))
        + " "
        + "$$$ ".join(generate_words(2, 200_000, 2000)),
    )
    docs = table(spark, [*rows, *edge_case_rows, corrupted_tail_row])
    model = QualityClassifier.fit(
        docs, table(spark, [(n, int(n % 3 > 0)) for n in range(450)], LABEL_SCHEMA)
    )
    scored = collect_rows(model.score(docs))
    assert len(scored) == docs.count() and all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    scores = {doc_id: score for doc_id, score, _ in scored}
    assert np.mean([(scores[n] >= 0.5) == (n % 3 > 0) for n in range(450, 900)]) >= 0.99
    assert scores[1000] == pytest.approx(scores[1002]) and scores[
        None
    ] == pytest.approx(scores[1])
    assert scores[2000] < 0.5
    filtered = model.keep(docs)
    assert filtered.columns == docs.columns and filtered.count() == sum(
        predicted for _, _, predicted in scored
    )


def test_sample_is_bounded_and_handles_conflicting_or_invalid_labels(spark):
    docs = table(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "d"), (5, "e"), (None, "f")]
    )
    labels = table(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, 0), (4, None), (5, 7), (6, 1), (None, 1)],
        LABEL_SCHEMA,
    )
    assert sorted(
        row[:2]
        for row in collect_rows(sample_labelled_texts(docs, labels, ["quality"], 9))
    ) == [("", [0]), ("a", [1])]
    assert sample_labelled_texts(docs, labels, ["quality"], max_examples=1).count() == 1


def test_score_is_one_half_without_training_examples(spark):
    model = QualityClassifier.fit(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert model.score(table(spark, [])).count() == 0
    assert collect_rows(model.score(table(spark, [(1, "any text")]))) == [(1, 0.5, 1)]
