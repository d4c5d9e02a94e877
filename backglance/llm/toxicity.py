"""Multi-label toxicity classification with a classifier chain.

Each category has a logistic regression on the words of a text and on the probabilities of all earlier categories.
During training those probabilities are out-of-fold: they come from models that have not seen the example. This
prevents label leakage, so later models weight earlier ones by how well they perform on unseen texts.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.functions.columns import quote_identifier
from backglance.llm.learning import (
    MAX_EXAMPLES,
    optimize_with_adam,
    sample_labelled_texts,
    load_arrays,
    prior_logit,
    save_arrays,
    sigmoid,
)
from backglance.llm.tasks import map_blocks, numbers, materialize, valid_utf8_text
from backglance.llm.words import Ragged, split_normalized_words, hash_bytes, prefix_sums

MAX_TERMS = 2048
# A term must multiply a category's odds by this factor. That excludes common words, keeping the training matrix sparse.
MIN_ODDS_RATIO = 5
FOLDS = 3

# Common English keywords that indicate the category of a text already labelled toxic.
CATEGORY_KEYWORDS = {
    "threat": ("kill", "hurt", "destroy", "die"),
    "insult": ("idiot", "stupid", "moron", "fool", "dumb", "loser"),
    "contempt": ("disgusting", "worthless", "pathetic", "trash", "scum", "filth"),
}

# A word's prefix is a separate stem term, shared by its inflections and compounds.
_STEM_BYTES = 6
# Longer texts contain indicative words by chance, so length is also a feature. It is near 0 for texts well under this.
_TYPICAL_TERMS = 500
_STEPS, _BATCH, _RATE = 300, 1500, 0.3
_RIDGE, _LASSO = 0.05, 0.3


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix in COO format, with a log-length feature for each text."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    log_lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> "TermMatrix":
        terms = _extract_terms(texts)
        vocab_idx = (
            pc.index_in(terms.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(vocab_idx >= 0)
        doc_terms, counts = Ragged(
            vocab_idx[in_vocab], np.searchsorted(in_vocab, terms.bounds)
        ).counted()
        return cls(
            doc_terms.rows,
            doc_terms.values,
            np.log2(1 + counts),
            np.log1p(terms.lengths / _TYPICAL_TERMS),
        )

    def part(self, start_row: int, end_row: int) -> "TermMatrix":
        entries = slice(*np.searchsorted(self.rows, [start_row, end_row]))
        lengths = self.log_lengths[start_row:end_row]
        return TermMatrix(
            self.rows[entries] - start_row,
            self.terms[entries],
            self.values[entries],
            lengths,
        )


@dataclass(frozen=True)
class Link:
    """One classifier in the chain. ``context_weights`` apply to the intercept, log length and earlier probabilities."""

    term_weights: np.ndarray
    context_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        matrix: TermMatrix,
        prev_probs: np.ndarray,
        labels: np.ndarray,
        n_terms: int,
    ) -> "Link":
        """Fit a regularized logistic regression with non-negative term weights, ignoring rows with a NaN label.

        Without examples of both classes, the model predicts the prior.
        """
        is_labelled = ~np.isnan(labels)
        link = cls(np.zeros(n_terms), np.zeros(2 + prev_probs.shape[1]))
        link.context_weights[0] = prior_logit(labels[is_labelled])
        n_batches = len(labels) // _BATCH + 1
        bounds = np.linspace(0, len(labels), n_batches + 1, dtype=int)
        batches = cycle(
            [
                (matrix.part(start, end), prev_probs[start:end], labels[start:end])
                for start, end in pairwise(bounds)
            ]
        )

        def compute_gradients() -> list[np.ndarray]:
            np.maximum(link.term_weights, 0, out=link.term_weights)
            batch, batch_prev_probs, batch_labels = next(batches)
            error = n_batches * np.nan_to_num(
                link.probabilities(batch, batch_prev_probs) - batch_labels
            )
            term_grad = np.bincount(
                batch.terms, error[batch.rows] * batch.values, n_terms
            )
            context_grad = error @ _build_context_features(batch, batch_prev_probs)
            return [
                term_grad + _RIDGE * link.term_weights + _LASSO,
                context_grad + _RIDGE * link.context_weights,
            ]

        if len(np.unique(labels[is_labelled])) == 2:
            optimize_with_adam(
                [link.term_weights, link.context_weights],
                compute_gradients,
                _STEPS,
                _RATE,
            )
        return cls(np.maximum(link.term_weights, 0), link.context_weights)

    def probabilities(self, matrix: TermMatrix, prev_probs: np.ndarray) -> np.ndarray:
        term_logits = np.bincount(
            matrix.rows,
            self.term_weights[matrix.terms] * matrix.values,
            len(prev_probs),
        )
        return sigmoid(
            term_logits
            + _build_context_features(matrix, prev_probs) @ self.context_weights
        )


def fit_classifier_chain(
    matrix: TermMatrix, labels: np.ndarray, folds: np.ndarray, n_terms: int
) -> list[Link]:
    """Fit one classifier per column of ``labels``, each using the out-of-fold probabilities of those before it."""
    links, prev_probs = [], np.empty((len(labels), 0))
    for category_labels in labels.T:
        links.append(Link.fit(matrix, prev_probs, category_labels, n_terms))
        if len(links) < labels.shape[1]:
            oof_probs = np.empty(len(labels))
            for fold in np.unique(folds):
                fold_model = Link.fit(
                    matrix,
                    prev_probs,
                    np.where(folds == fold, np.nan, category_labels),
                    n_terms,
                )
                oof_probs[folds == fold] = fold_model.probabilities(matrix, prev_probs)[
                    folds == fold
                ]
            prev_probs = np.column_stack([prev_probs, oof_probs])
    return links


@dataclass(frozen=True)
class ToxicityChain:
    """Classifier chain that predicts a probability for each of ``categories``, in order, from the text alone."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: list[Link]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_examples: int = MAX_EXAMPLES,
    ) -> "ToxicityChain":
        """Train on at most ``max_examples`` documents. ``labels`` has ``doc_id`` and a 0/1 column per category.

        A null label excludes the example from that category only; see ``sample_labelled_texts`` for duplicate
        handling. With empty tables or a single class, every text gets the category's smoothed prior.
        """
        return cls._fit(
            sample_labelled_texts(docs, labels, categories, max_examples), categories
        )

    @classmethod
    def fit_from_one_label(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        cues: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
        max_examples: int = MAX_EXAMPLES,
    ) -> "ToxicityChain":
        """Train like ``fit`` from a single overall label, which follows the categories of ``cues`` in the chain.

        An example is positive for a category if it is labelled toxic and contains one of that category's keywords.
        """
        overall_label = F.col("marks")[0]
        patterns = (
            rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords))})\b"
            for keywords in cues.values()
        )
        weak_labels = [
            F.when(
                overall_label == 1, F.col("text").rlike(pattern).cast("int")
            ).otherwise(overall_label)
            for pattern in patterns
        ]
        sample = sample_labelled_texts(
            docs, labels, [label_col], max_examples
        ).withColumn("marks", F.array(*weak_labels, overall_label))
        return cls._fit(sample, [*cues, label_col])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityChain":
        arrays = load_arrays(spark, path)
        categories = tuple(arrays["categories"].tolist())
        links = [
            Link(arrays[f"terms_{i}"], arrays[f"context_{i}"])
            for i in range(len(categories))
        ]
        return cls(categories, arrays["vocabulary"], links)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain to a directory, so that unlabelled texts can be scored later."""
        arrays = {"categories": self.categories, "vocabulary": self.vocabulary}
        for i, link in enumerate(self.links):
            arrays |= {
                f"terms_{i}": link.term_weights,
                f"context_{i}": link.context_weights,
            }
        save_arrays(spark, arrays, path)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict probabilities, with one row per text and one column per category."""
        matrix = TermMatrix.of(texts, self.vocabulary)
        probs = np.empty((len(texts), 0))
        for link in self.links:
            probs = np.column_stack([probs, link.probabilities(matrix, probs)])
        return probs

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and one ``<category>_score`` per category for each row, without a shuffle.

        Texts are never truncated. Null and blank texts are scored as having no words. Duplicate rows and rows with a
        null id are scored like any other.
        """
        broadcast_chain = docs.sparkSession.sparkContext.broadcast(self)
        schema = ", ".join(
            [
                "doc_id bigint",
                *(
                    f"{quote_identifier(f'{name}_score')} double"
                    for name in self.categories
                ),
            ]
        )
        texts_df = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text())
        return map_blocks(
            texts_df,
            lambda block: [
                block["doc_id"],
                *broadcast_chain.value.probabilities(block["text"]).T,
            ],
            schema,
        )

    @classmethod
    def _fit(cls, sample: DataFrame, categories: Sequence[str]) -> "ToxicityChain":
        sample = materialize(
            sample.select("lot", "marks", valid_utf8_text()), "examples"
        )
        vocabulary = _select_informative_terms(sample, len(categories))

        def extract_features(block: pa.RecordBatch) -> list:
            matrix = TermMatrix.of(block["text"], vocabulary)
            bounds = prefix_sums(np.bincount(matrix.rows, minlength=len(block)))
            terms, values = (
                Ragged(column, bounds).to_arrow()
                for column in (matrix.terms, matrix.values)
            )
            return [block["lot"], block["marks"], matrix.log_lengths, terms, values]

        schema = "lot bigint, marks array<int>, log_length double, terms array<smallint>, values array<float>"
        examples = map_blocks(sample, extract_features, schema).toArrow().sort_by("lot")
        sample_keys, labels, log_lengths, terms, values = (
            column.combine_chunks() for column in examples.columns
        )
        coo_arrays = (
            terms.value_parent_indices(),
            terms.flatten().cast(pa.int64()),
            values.flatten(),
        )
        matrix = TermMatrix(*map(numbers, coo_arrays), numbers(log_lengths))
        labels = numbers(labels.flatten().cast(pa.float64())).reshape(
            -1, len(categories)
        )
        return cls(
            tuple(categories),
            vocabulary,
            fit_classifier_chain(
                matrix, labels, numbers(sample_keys) % FOLDS, len(vocabulary)
            ),
        )


def _build_context_features(matrix: TermMatrix, prev_probs: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(prev_probs)), matrix.log_lengths, prev_probs])


def _extract_terms(texts: pa.Array) -> Ragged:
    """Return two hashed terms per word: the word and its stem."""
    words = split_normalized_words(texts)
    stems = ~hash_bytes(
        words.text.values,
        words.starts,
        np.minimum(words.ends, words.starts + _STEM_BYTES),
    )
    return Ragged(
        np.column_stack([words.hashes.values, stems]).ravel().view(np.int64),
        2 * words.hashes.bounds,
    )


def _select_informative_terms(sample: DataFrame, n_categories: int) -> np.ndarray:
    """Select up to ``MAX_TERMS`` terms most overrepresented in any category, ranked by the G statistic."""
    hit_cols = [f"hits_{i}" for i in range(n_categories)]
    totals = sample.agg(
        F.count("*"), *(F.count_if(F.col("marks")[i] == 1) for i in range(n_categories))
    )
    n_examples, *positive_counts = totals.first()

    def count_terms(block: pa.RecordBatch) -> list:
        doc_terms = _extract_terms(block["text"]).counted()[0]
        terms, term_idx = np.unique(doc_terms.values, return_inverse=True)
        is_positive = (
            numbers(block["marks"].flatten()).reshape(-1, n_categories)[doc_terms.rows]
            == 1
        )
        return [
            terms,
            np.bincount(term_idx),
            *(
                np.bincount(term_idx[mask], minlength=len(terms))
                for mask in is_positive.T
            ),
        ]

    partial_counts = map_blocks(
        sample,
        count_terms,
        ", ".join(f"{name} bigint" for name in ["term", "texts", *hit_cols]),
    )
    term_counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ["texts", *hit_cols])
    )
    g_stats = [
        _g_statistic(F.col(name), (n_positive + 1) / (n_examples + 2))
        for name, n_positive in zip(hit_cols, positive_counts)
    ]
    scored_terms = term_counts.filter("texts > 1").select(
        "term", F.array_max(F.array(*g_stats)).alias("surprise")
    )
    top_terms = (
        scored_terms.filter("surprise > 0")
        .orderBy(F.desc("surprise"), "term")
        .take(MAX_TERMS)
    )
    return np.array([row.term for row in top_terms], np.int64)


def _g_statistic(positives: Column, base_rate: float) -> Column:
    def weighted_log_ratio(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("texts") * expected_rate))
        ).otherwise(0)

    negatives = F.col("texts") - positives
    return F.when(
        positives * (1 - base_rate) > MIN_ODDS_RATIO * negatives * base_rate,
        weighted_log_ratio(positives, base_rate)
        + weighted_log_ratio(negatives, 1 - base_rate),
    )
