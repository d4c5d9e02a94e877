"""Synthetic corpora and reference implementations for testing the corpus operators."""

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.sources.storage import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """size score count row copies rank bin key version digest component kept start end span spans part target
    taken head lot marks vector group cell step bytes item_id"""

EDGE_CASE_TEXTS = [None, "", " \t\n ", "x", "naïve 漢字 🙂  end\x00", "a" * 5000]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions in operators."""
    return (
        create_small_dataframe(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES.split(), F.lit("clash")))
        .repartition(3)
    )


def generate_words(seed: int, n_words: int, vocab_size: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size):x}" for _ in range(n_words)]


def join_words(*parts: Sequence[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    words: Sequence[str], positions: Iterable[int], tag: object
) -> list[str]:
    edit_positions = set(positions)
    return [
        f"edit{tag}at{position}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
