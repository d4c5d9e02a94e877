"""Corpus operators with production settings, run on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Tokenizer files are loaded from the
directory in the ``TOKENIZER_DIR`` environment variable, unless a directory is passed explicitly.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.llm.decontamination import score_contamination
from backglance.llm.embedding_duplicates import cluster_embeddings
from backglance.llm.mixing import Mixture
from backglance.llm.near_duplicates import MinHash, cluster_near_duplicates
from backglance.llm.passages import find_repeated_passages
from backglance.llm.quality import QualityClassifier
from backglance.llm.token_counts import PieceCounter, count_tokens
from backglance.llm.token_files import TokenFiles
from backglance.llm.toxicity import ToxicityChain
from backglance.sources.storage import new_run_dir
from backglance.sources.warehouse import Warehouse, collect_config_rows

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 0


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every document that contains at least half of a benchmark item, in any order."""
    warehouse = Warehouse(spark, data_dir)
    return score_contamination(
        warehouse.table("documents"), warehouse.table("benchmark")
    )


def grammar_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, and read back each document's position, length and checksum."""
    return write_token_files(Warehouse(spark, data_dir).table("documents")).checksums()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. A third of the labels are held out to evaluate the classifier."""
    warehouse = Warehouse(spark, data_dir)
    docs = warehouse.table("documents")
    scored = QualityClassifier.fit(docs, training_labels(warehouse)).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 words or more that also appear in an earlier document."""
    return find_repeated_passages(Warehouse(spark, data_dir).table("documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents and score each category, using the same holdout set as ``quality_scores``."""
    warehouse = Warehouse(spark, data_dir)
    docs = warehouse.table("documents")
    scored = ToxicityChain.fit_from_one_label(docs, training_labels(warehouse)).score(
        docs
    )
    return scored.select(
        "doc_id",
        (F.col("toxic_score") >= 0.5).alias("toxic"),
        *reversed(scored.columns[1:])
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.93 within each label, and keep one per cluster."""
    return cluster_embeddings(
        Warehouse(spark, data_dir).table("embeddings"), within="label"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's word pieces by greedy longest match against a 32,000-piece vocabulary."""
    counter = PieceCounter.from_sentencepiece(
        _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(Warehouse(spark, data_dir).table("documents"), counter)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity of at least 0.8 on four-word shingles, and keep one per cluster."""
    return cluster_near_duplicates(
        Warehouse(spark, data_dir).table("documents"), MinHash(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the weighted source mixture samples from each document."""
    return build_weighted_mixture(Warehouse(spark, data_dir).table("documents")).plan()


def training_labels(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("labels").filter(~_is_held_out())


def build_weighted_mixture(docs: DataFrame) -> Mixture:
    """Weight the sources 5, 2, 1, 5... in code point order, nulls last. Short documents are sampled less often."""
    sources = collect_config_rows(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    return Mixture(
        docs,
        {row.source: weight for row, weight in zip(sources, cycle(SOURCE_WEIGHTS))},
        length_bias=0.25,
    )


def write_token_files(docs: DataFrame, tokenizer_dir: str | None = None) -> TokenFiles:
    """Write the documents as byte-level BPE token ids to a new directory in shared storage."""
    token_files = TokenFiles(
        docs.sparkSession, new_run_dir(docs.sparkSession, "tokens")
    )
    token_files.write(docs, _tokenizer_path("byte_bpe_50k.json", tokenizer_dir), END_ID)
    return token_files


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
