import math

import numpy as np
import pytest

from backglance.llm.embedding_duplicates import CosineLSH, cluster_embeddings
from tests.llm.support import find_connected_components, table
from tests.support import collect_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_vector_pairs(cosine, n_pairs, width=32):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(n_pairs, width)))
    noise = rng.normal(size=(n_pairs, width))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("block_rows", [2048, 100, 25])
def test_neighbour_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24))[np.minimum(rng.integers(80, size=700), 59)]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0.1, 0.4, (700, 1)
    )
    vectors = np.vstack([vectors, vectors[:40], vectors[:40], 3 * vectors[30:50]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in components.items()
    ]

    embeddings = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )
    assert (
        sorted(
            collect_rows(
                cluster_embeddings(
                    embeddings, "label", CosineLSH(block_rows=block_rows)
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("recall", [0.9, 0.9999])
def test_collision_filter_and_lsh_cells_meet_target_recall(recall):
    lsh, (left, right) = CosineLSH(recall=recall), generate_vector_pairs(
        0.93, 2000, width=256
    )
    is_candidate = np.vstack([mask for _, mask in lsh.candidates(left, right)])
    shares_cell = (lsh.cells(left, bits=8) == lsh.cells(right, bits=8)).any(axis=1)
    assert (is_candidate.diagonal() & shares_cell).mean() >= recall - 0.002
    assert is_candidate.sum() - is_candidate.trace() < 100


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (200, [1.0], None),
        (201, [1.0], None),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    rows += [(4, [1.0, 1.0, 0.0], 1), (5, [1.0, 1.0], 2), (None, [1.0, 1.0], 1)]
    expected_valid = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
    ]
    assert (
        sorted(
            collect_rows(cluster_embeddings(table(spark, rows, VECTOR_SCHEMA), "label"))
        )
        == expected_valid + expected_singletons
    )


def test_compares_all_vectors_without_grouping_column(spark):
    embeddings = table(
        spark, [(1, [1.0, 0.1], 1), (2, [1.0, 0.0], None)], VECTOR_SCHEMA
    )
    assert sorted(collect_rows(cluster_embeddings(embeddings))) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert cluster_embeddings(table(spark, [], VECTOR_SCHEMA)).count() == 0
