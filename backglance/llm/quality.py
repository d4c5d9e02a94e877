"""Text quality classifier using pooled random-indexing word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.llm.learning import (
    MAX_EXAMPLES,
    optimize_with_adam,
    sample_labelled_texts,
    load_arrays,
    log_loss,
    prior_logit,
    save_arrays,
    sigmoid,
)
from backglance.llm.tasks import map_blocks, numbers, score_texts
from backglance.llm.word_vectors import WordVectors

HIDDEN_UNITS = 32

_STEPS = 3000
_BATCH = 128
_RATE = 0.01
_DECAY = 1e-3
# One in this many examples is held out from training for calibration.
_CALIBRATION_MODULUS = 5
_TEMPERATURES = np.geomspace(1 / 8, 8, 193)


@dataclass(frozen=True)
class Network:
    """A feedforward network with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        hidden_units: int = HIDDEN_UNITS,
        seed: int = 0,
    ) -> "Network":
        """Train the network by minimising log loss. If either class is missing, it predicts the prior log-odds."""
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        hidden_weights = rng.normal(
            0, 0.3 / np.sqrt(n_features), (n_features, hidden_units)
        )
        hidden_bias = np.zeros(hidden_units)
        output_weights = np.zeros(hidden_units)
        output_bias = np.array([prior_logit(targets)])
        parameters = [hidden_weights, hidden_bias, output_weights, output_bias]
        if len(np.unique(targets)) < 2:
            return cls(np.zeros(n_features), np.ones(n_features), *parameters)
        centre = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-3

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.integers(len(targets), size=_BATCH)
            scaled = (features[batch] - centre) / scale
            activations = np.maximum(scaled @ hidden_weights + hidden_bias, 0)
            error = (
                sigmoid(activations @ output_weights + output_bias) - targets[batch]
            ) / _BATCH
            hidden_grad = np.outer(error, output_weights) * (activations > 0)
            return [
                scaled.T @ hidden_grad + _DECAY * hidden_weights,
                hidden_grad.sum(0),
                error @ activations + _DECAY * output_weights,
                error.sum(),
            ]

        optimize_with_adam(parameters, compute_gradients, _STEPS, _RATE)
        return cls(centre, scale, *parameters)

    def logits(self, features: np.ndarray) -> np.ndarray:
        activations = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return activations @ self.output_weights + self.output_bias


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if either class is missing.

    Targets are smoothed as in Platt scaling, so that a perfectly classified sample does not cause overconfidence.
    """
    n_positive = targets.sum()
    n_negative = len(targets) - targets.sum()
    if not n_positive or not n_negative:
        return 1.0
    smoothed_targets = np.where(
        targets == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: log_loss(logits / temperature, smoothed_targets),
        )
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a text would be labelled 1. Scores depend only on the text."""

    vectors: WordVectors
    network: Network
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = MAX_EXAMPLES,
    ) -> "QualityClassifier":
        """Fit word vectors on all of ``docs``, and the network on at most ``max_examples`` labelled documents.

        ``labels`` has ``doc_id`` and a 0/1 column named by ``label_col``; see ``sample_labelled_texts`` for null and
        duplicate handling. With empty input or a single class, every text gets the same smoothed prior.
        """
        vectors = WordVectors.fit(docs)
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
        sample = sample_labelled_texts(
            docs, labels, [label_col], max_examples
        ).withColumn("mark", F.col("marks")[0])

        def extract_features(block: pa.RecordBatch) -> list:
            return [
                block["lot"],
                block["mark"],
                list(broadcast_vectors.value.pool(block["text"])),
            ]

        examples = (
            map_blocks(
                sample, extract_features, "lot bigint, mark int, pooled array<float>"
            )
            .toArrow()
            .sort_by("lot")
        )
        features = numbers(examples["pooled"].combine_chunks().flatten()).reshape(
            -1, vectors.pooled_width
        )
        targets = numbers(examples["mark"])
        is_holdout = numbers(examples["lot"]) % _CALIBRATION_MODULUS == 0
        network = Network.fit(features[~is_holdout], targets[~is_holdout])
        return cls(
            vectors,
            network,
            fit_temperature(network.logits(features[is_holdout]), targets[is_holdout]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        arrays = load_arrays(spark, path)
        vectors = WordVectors(arrays.pop("vectors"))
        temperature = float(arrays.pop("temperature"))
        return cls(vectors, Network(**arrays), temperature)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, so that later crawls can be scored consistently."""
        save_arrays(
            spark,
            {
                "vectors": self.vectors.table,
                "temperature": self.temperature,
                **vars(self.network),
            },
            path,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        pooled = self.vectors.pool(texts)
        return sigmoid(self.network.logits(pooled) / self.temperature) * pooled.any(
            axis=1
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row without a shuffle, returning ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5).

        Long texts are pooled without truncation. Null and blank texts score 0. Duplicate rows and rows with a null id
        are scored like any other.
        """
        scored = docs.select("doc_id", self._score(docs.sparkSession).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
        return docs.filter(self._score(docs.sparkSession) >= threshold)

    def _score(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        return score_texts(
            spark, lambda texts: broadcast_model.value.probabilities(texts)
        )
