"""Readers for a directory of Parquet tables containing the fact log, labels and supporting data."""

from pyspark.sql import DataFrame, Row, SparkSession

from backglance.plans.dictionary import Dictionary
from backglance.sources.inputs import (
    POINT_KEYS,
    label_outcomes,
    prepare_facts,
    prepare_labels,
)

_LINES_SCHEMA = "file_id bigint, line_no bigint, feed string, line string"

# Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {
    "fact_log": "entity string, attribute string, value string, rawtime string, landed_at timestamp_ntz",
    "label_rows": "entity string, rawtime string, outcome string, loss string, landed_at timestamp_ntz",
    "fact_lines": _LINES_SCHEMA,
    "label_lines": _LINES_SCHEMA,
    "signal_series": "series_id bigint, samples array<struct<re: double, im: double>>",
    "dictionary_lines": "line_no bigint, line string",
    "job_configs": "job_name string, config_json string, cli_args array<string>",
}

MOST_SETTINGS_ROWS = 100_000


class Warehouse:
    """Reads tables stored at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def facts(self, *attributes: str) -> DataFrame:
        """Return typed facts for the given attributes, or for all attributes if none are given."""
        return prepare_facts(self.table("fact_log"), attributes)

    def labels(self) -> DataFrame:
        """Return typed label rows that have an entity, with ``outcome`` and ``loss`` as strings."""
        return prepare_labels(self.table("label_rows").drop("landed_at"))

    def points(self) -> DataFrame:
        """Return each label's ``entity`` and ``label_time``. Window operators skip invalid times and deduplicate."""
        return prepare_labels(self.table("label_rows")).select(*POINT_KEYS)

    def outcomes(self) -> DataFrame:
        """Return one row per label point, with numeric ``outcome`` and ``loss``."""
        return label_outcomes(prepare_labels(self.table("label_rows")))

    def dictionary_lines(self) -> list[str]:
        rows = sorted(
            collect_config_rows(self.table("dictionary_lines")),
            key=lambda row: row.line_no,
        )
        return [row.line or "" for row in rows]

    def dictionary(self) -> Dictionary:
        return Dictionary(self.dictionary_lines())


def collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect a manually maintained config table. Fails above the row limit to avoid an unbounded collect."""
    rows = config_df.take(MOST_SETTINGS_ROWS + 1)
    if len(rows) > MOST_SETTINGS_ROWS:
        raise ValueError(
            f"a table of settings may not have more than {MOST_SETTINGS_ROWS} rows"
        )
    return rows
