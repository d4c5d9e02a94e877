"""Shared classifier utilities: bounded training samples, an Adam optimizer, and weight serialization."""

import io
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.llm.tasks import broadcast_if_small, materialize, select_texts
from backglance.sources.storage import read_table, create_small_dataframe, write_files

MAX_EXAMPLES = 20_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled texts by id hash, returning ``text``, ``marks`` and ``lot``.

    ``marks`` holds one label per column: 1 if any label row for the id is 1, else 0 if any is 0, else null. Texts
    with no valid label are excluded. Identical texts are deduplicated so that a heavily duplicated text cannot
    dominate training or leak across a train/test split. ``lot`` is the hash of the text.
    """
    label_aggs = [
        F.max(F.when(F.col(name).cast("int").isin(0, 1), F.col(name).cast("int")))
        for name in label_columns
    ]
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.array(*label_aggs).alias("marks"))
        .filter(F.array_max("marks").isNotNull())
    )
    matched_labels = doc_labels.join(
        select_texts(docs).select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        "sample",
    )
    examples = (
        select_texts(docs)
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .fillna({"text": ""})
    )
    merged_labels = F.array(
        *(F.max(F.col("marks")[i]) for i in range(len(label_columns)))
    )
    return (
        examples.groupBy("text")
        .agg(merged_labels.alias("marks"))
        .withColumn("lot", F.xxhash64("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def prior_logit(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def optimize_with_adam(
    parameters: list[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``parameters`` in place using Adam, with a learning rate that decays linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)


def save_arrays(
    spark: SparkSession, arrays: Mapping[str, ArrayLike], path: str
) -> None:
    """Save named arrays as a table with one ``.npy`` blob per row, overwriting ``path``. Pickling is disabled."""

    def serialize(values: ArrayLike) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, values, allow_pickle=False)
        return buffer.getvalue()

    rows = [(name, serialize(values)) for name, values in arrays.items()]
    write_files(
        create_small_dataframe(spark, rows, "name string, content binary").coalesce(1),
        path,
    )


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return {
        name: np.load(io.BytesIO(content))
        for name, content in read_table(spark, path).collect()
    }
