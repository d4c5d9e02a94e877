"""Corpus preprocessing pipeline: quality filtering, near-duplicate removal, decontamination, mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages but the last return unmodified rows from ``docs``, including any extra columns. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from backglance.llm.decontamination import decontaminate
from backglance.llm.near_duplicates import drop_near_duplicates
from backglance.llm.quality import QualityClassifier
from backglance.llm.queries import (
    training_labels,
    build_weighted_mixture,
    write_token_files,
)
from backglance.llm.tasks import materialize
from backglance.sources.warehouse import Warehouse


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the quality classifier scores below 0.5. Only the text is scored; null is treated as empty."""
    return QualityClassifier.fit(docs, training_labels(Warehouse(spark, sf_dir))).keep(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Rows with no ID or no words are retained."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop IDs whose text contains at least half of a benchmark item. Rows with no ID or no words are retained."""
    return decontaminate(docs, Warehouse(spark, sf_dir).table("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to match its weight. Repeated rows keep their ID."""
    return build_weighted_mixture(docs).documents()


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token IDs for every row, and return each row's position and checksum as read back from the files.

    Duplicate rows are included, and null text is treated as empty.
    """
    return write_token_files(docs).checksums()


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet to the shared directory and read back."""
    docs = Warehouse(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
