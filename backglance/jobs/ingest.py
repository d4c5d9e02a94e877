"""Ingest delivered files, provided as rows with ``file_id``, ``line_no``, ``feed`` and ``line``.

Every line is written either to the output or to a quarantine table with its rejection ``reason``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.sources.batches import PartitionedTable
from backglance.sources.delimited import quote_if_needed
from backglance.sources.lines import (
    OK,
    check_fact_lines,
    check_label_lines,
    is_ok,
    write_lines,
)
from backglance.sources.storage import cached, write_table

LINE_KEY = ["file_id", "line_no"]

# Consecutive file IDs share a partition, so a delivery touches few partitions. Partition numbers wrap at PARTITIONS.
FILES_PER_PARTITION = 256
PARTITIONS = 1024


def load_fact_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append valid lines to ``<output_dir>/facts`` and the rest to ``<output_dir>/quarantine``; return the fact table.

    The load is idempotent: only new lines are appended, so reloading files or retrying a run creates no duplicates.
    """
    facts, quarantine = (
        _line_table(lines.sparkSession, f"{output_dir}/{name}")
        for name in ("facts", "quarantine")
    )
    with cached(check_fact_lines(lines)) as validated:
        accepted = validated.filter(is_ok()).select(
            *LINE_KEY, "entity", "attribute", "value", "value_num", "fact_time"
        )
        _append_new_lines(quarantine, _select_rejected_lines(validated))
        _append_new_lines(facts, accepted)
    return facts.read()


def load_label_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Idempotently append valid lines to ``<output_dir>/labels`` and the rest to ``<output_dir>/quarantine``.

    Returns the ``verdict`` of every stored line, along with the parsed fields of accepted lines.
    """
    labels, quarantine = (
        _line_table(lines.sparkSession, f"{output_dir}/{name}")
        for name in ("labels", "quarantine")
    )
    with cached(check_label_lines(lines)) as validated:
        _append_new_lines(quarantine, _select_rejected_lines(validated))
        _append_new_lines(
            labels,
            validated.filter(is_ok()).select(
                *LINE_KEY, "entity", "label_time", "extras"
            ),
        )
    rejected = quarantine.read().select(*LINE_KEY, F.col("reason").alias("verdict"))
    return rejected.unionByName(
        labels.read().withColumn("verdict", F.lit(OK)), allowMissingColumns=True
    )


def convert_archive(lines: DataFrame, output_dir: str) -> DataFrame:
    """Convert the ``comma`` feed to pipe-delimited text files in the new directory ``<output_dir>/converted``.

    Returns each converted line with the key of its source line. A field containing both a pipe and a double quote
    cannot be represented in the pipe-delimited format, so its line is quarantined as ``unquotable``.
    """
    fields = F.array(
        "entity",
        "attribute",
        F.coalesce("value", F.lit("")),
        F.concat("rawtime", F.lit(" 00:00:00")),
    )
    is_unquotable = F.exists(
        fields, lambda field: field.contains("|") & field.contains('"')
    )
    converted = check_fact_lines(lines.filter(F.col("feed") == "comma")).select(
        *LINE_KEY,
        "line",
        F.when(is_ok() & is_unquotable, "unquotable")
        .otherwise(F.col("verdict"))
        .alias("verdict"),
        F.array_join(F.transform(fields, quote_if_needed), "|").alias("converted"),
    )
    with cached(converted):
        write_lines(converted.filter(is_ok()), "converted", f"{output_dir}/converted")
        write_table(_select_rejected_lines(converted), f"{output_dir}/quarantine")
        return write_table(
            converted.filter(is_ok()).select(*LINE_KEY, "converted"),
            f"{output_dir}/origins",
        )


def _select_rejected_lines(validated: DataFrame) -> DataFrame:
    return validated.filter(~is_ok()).select(
        *LINE_KEY, "line", F.col("verdict").alias("reason")
    )


def _line_table(spark: SparkSession, path: str) -> PartitionedTable:
    bucket = F.pmod(F.floor(F.col("file_id") / FILES_PER_PARTITION), F.lit(PARTITIONS))
    return PartitionedTable(spark, path, F.concat_ws("-", F.lit("files"), bucket))


def _append_new_lines(table: PartitionedTable, lines: DataFrame) -> None:
    batch_id = table.next_batch()
    table.append(table.unseen(lines, LINE_KEY, before=batch_id), batch_id)
