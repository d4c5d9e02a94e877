"""Tests for the toxicity classifier chain. All texts and toxic terms are synthetic."""

import random

import numpy as np
import pytest

from backglance.llm.toxicity import TermMatrix, ToxicityChain, fit_classifier_chain
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, table, join_words
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def generate_labeled_text(number):
    rng = random.Random(number)
    insult = rng.random() < 0.2
    threat = rng.random() < 0.15
    words = generate_words(number, rng.randint(20, 150), 3000)
    words += rng.choices(["Blorg!", "snarf", "GRUMPF,"], k=3 * insult)
    words += rng.choices(["zap", "bonk"], k=3 * threat)
    rng.shuffle(words)
    return join_words(words), (int(insult), int(threat), int(insult or threat))


@pytest.fixture(scope="module")
def corpus():
    return dict(enumerate(map(generate_labeled_text, range(1200))))


def held_out_accuracy(scores, corpus):
    return np.mean(
        [(np.array(scores[n]) >= 0.5) == corpus[n][1] for n in range(800, 1200)], axis=0
    )


def test_chain_classifies_held_out_texts_and_scores_edge_cases(spark, corpus):
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (None, "zap bonk zap"),
        (3000, join_words(["calm"] * 200_000, ["zap bonk"] * 300)),
    ]
    docs = table(
        spark,
        [*((n, text) for n, (text, _) in corpus.items()), *edge_cases, edge_cases[0]],
    )
    labels = [
        (n, insult, threat if n % 4 else None, toxic)
        for n, (_, (insult, threat, toxic)) in corpus.items()
    ]
    scored_df = ToxicityChain.fit(
        docs, table(spark, labels[:800], LABEL_SCHEMA), ["insult", "threat", "toxic"]
    ).score(docs)
    assert scored_df.columns == [
        "doc_id",
        "insult_score",
        "threat_score",
        "toxic_score",
    ]
    assert scored_df.count() == docs.count()
    scores = {doc_id: doc_scores for doc_id, *doc_scores in collect_rows(scored_df)}
    assert held_out_accuracy(scores, corpus).min() >= 0.99
    assert (
        max(max(scores[2000 + n]) for n in range(len(EDGE_CASE_TEXTS)))
        < 0.5
        < min(scores[None][2], scores[3000][2])
    )


def test_cue_words_split_single_label_into_categories(spark, corpus):
    docs = table(spark, [(n, text) for n, (text, _) in corpus.items()])
    labels = table(
        spark, [(n, None, None, corpus[n][1][2]) for n in range(800)], LABEL_SCHEMA
    )
    cues = {"insult": ["blorg", "snarf", "grumpf"], "threat": ["zap", "bonk"]}
    scored_df = ToxicityChain.fit_from_one_label(docs, labels, cues=cues).score(docs)
    assert (
        held_out_accuracy(
            {doc_id: doc_scores for doc_id, *doc_scores in collect_rows(scored_df)},
            corpus,
        ).min()
        >= 0.99
    )


@pytest.mark.parametrize("generalises", [True, False])
def test_chain_relies_on_upstream_classifier_only_if_it_generalises(generalises):
    size = 600
    row_ids = np.arange(size)
    labels = np.random.default_rng(0).integers(2, size=size)
    matrix = TermMatrix(
        row_ids, labels if generalises else row_ids, np.full(size, 4.0), np.zeros(size)
    )
    first, second = fit_classifier_chain(
        matrix,
        np.column_stack([labels, labels]).astype(float),
        row_ids % 3,
        n_terms=size,
    )
    assert np.array_equal(
        first.probabilities(matrix, np.empty((size, 0))) > 0.5, labels
    )
    assert (second.context_weights[-1] > 1) == generalises


def test_scores_default_to_one_half_without_training_data(spark):
    chain = ToxicityChain.fit(
        table(spark, []), table(spark, [], LABEL_SCHEMA), ["insult", "toxic"]
    )
    assert chain.score(table(spark, [])).count() == 0
    assert collect_rows(chain.score(table(spark, [(1, "any text")]))) == [(1, 0.5, 0.5)]
