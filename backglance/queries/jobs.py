"""Queries that run the feature job in each supported configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backglance.jobs import command_line
from backglance.jobs.declared_features import build_declared_features
from backglance.jobs.feature_job import run_on_raw_files
from backglance.jobs.legacy import compare_with_legacy, build_legacy_matrix
from backglance.jobs.saved_jobs import run_saved_jobs
from backglance.operators.matrix import feature_matrix, to_long
from backglance.plans.dictionary import Declarations
from backglance.plans.features import FeaturePlan
from backglance.sources.delimited import write_delimited
from backglance.sources.inputs import prepare_facts, prepare_labels
from backglance.sources.lines import write_lines
from backglance.sources.location import Location
from backglance.sources.storage import new_run_dir, write_json, write_table
from backglance.sources.warehouse import Warehouse

LEGACY_PLAN = FeaturePlan.grid("funds:int", "count,min,max,sum,stddev", [2])


def feature_job_command_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job on delimited files, passing every setting as a command-line option."""
    settings = {
        **_export_inputs(Warehouse(spark, sf_dir), new_run_dir(spark, "feature-job")),
        "static-features": "tier:int,funds:int",
        "dynamic-features": "sum,min,max,stddev",
        "window": "1,2,",
        "force-categorical": "null",
        "null-replacement": "null",
    }
    return command_line.run(_to_cli_args(settings), spark).matrix


def feature_job_config_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job on delimited files using only a JSON config file."""
    config_path = _write_config(
        Warehouse(spark, sf_dir), "funds:int", "stddev,max", "1,4,6"
    )
    return command_line.run(["--config-path", config_path], spark).matrix


def feature_job_config_override(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job from a config file, overriding its features, aggregates and windows on the command line."""
    overrides = {
        "config-path": _write_config(
            Warehouse(spark, sf_dir), "funds:int", "min,max", "1,2"
        ),
        "static-features": "spend:double,funds:int",
        "dynamic-features": "sum,min,max,stddev",
        "window": "1,2,6,18",
        "output-path": "",
    }
    return command_line.run(_to_cli_args(overrides), spark).matrix


def feature_job_legacy_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job in legacy mode, where old settings reproduce the matrix that existing models were trained on."""
    settings = {
        **_export_inputs(Warehouse(spark, sf_dir), new_run_dir(spark, "feature-job")),
        "legacy": "true",
        "static-features": "funds:int,plan:string",
        "dynamic-features": "count,sum,max,skew",
        "window": "1,4,6",
        "force-categorical": "funds",
        "null-replacement": "NA",
    }
    return command_line.run(_to_cli_args(settings), spark).matrix


def feature_job_day_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job from a config file with day-based windows."""
    windows = "30d,60d,90d,180d,360d,720d"
    config_path = _write_config(
        Warehouse(spark, sf_dir), "funds:int,plan:string", "sum,min,max,stddev", windows
    )
    return command_line.run(["--config-path", config_path], spark).matrix


def feature_job_dictionary_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job with features defined in a dictionary file, returning one row per label row and feature."""
    warehouse = Warehouse(spark, sf_dir)
    run_dir = new_run_dir(spark, "feature-job")
    dictionary = Location(spark, f"{run_dir}/dictionary.txt")
    dictionary.write_text("".join(f"{line}\n" for line in warehouse.dictionary_lines()))
    result = command_line.run(
        _to_cli_args(
            {**_export_inputs(warehouse, run_dir), "dictionary-path": dictionary.url}
        ),
        spark,
    )
    label_columns = ["entity", "_c2", "_c3", "rawtime"]
    return to_long(
        result.matrix,
        label_columns,
        result.plan.names,
        stored_as=result.plan.storable().names,
    )


def feature_matrix_library_call(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all nine standard aggregates for a continuous and a categorical feature, without writing files."""
    warehouse = Warehouse(spark, sf_dir)
    plan = FeaturePlan.grid(
        "spend:double,plan:string",
        "min,max,stddev,sum,mean,skew,count,first,last",
        [1, 6],
    )
    labels = prepare_labels(warehouse.table("label_rows").drop("landed_at"))
    return feature_matrix(
        labels, prepare_facts(warehouse.table("fact_log"), plan.attributes), plan
    )


def feature_job_raw_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job on raw pipe-delimited files containing headers, truncated lines and malformed quotes."""
    warehouse = Warehouse(spark, sf_dir)
    run_dir = new_run_dir(spark, "raw-file-job")
    for name in ("fact_lines", "label_lines"):
        write_lines(
            warehouse.table(name).filter(F.col("feed") == "pipe"),
            "line",
            f"{run_dir}/{name}",
        )
    plan = FeaturePlan.grid("spend:double,funds:long", "count,mean", [2, 6])
    input_paths = f"{run_dir}/fact_lines", f"{run_dir}/label_lines"
    return run_on_raw_files(
        spark, *input_paths, plan, f"{run_dir}/matrix", f"{run_dir}/quarantine"
    )


def feature_job_legacy_parity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the matrix that older models expect, with lexicographic min/max and join fan-out from duplicate labels."""
    warehouse = Warehouse(spark, sf_dir)
    labels = warehouse.labels().select("entity", "rawtime", "label_time")
    return write_table(
        build_legacy_matrix(labels, warehouse.facts("funds"), LEGACY_PLAN),
        new_run_dir(spark, "legacy-matrix"),
    )


def legacy_switch_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows of each legacy feature that would change under standard semantics, to help plan retraining."""
    warehouse = Warehouse(spark, sf_dir)
    return compare_with_legacy(
        warehouse.labels(), warehouse.facts("funds"), LEGACY_PLAN
    )


def feature_jobs_from_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every saved job and report which were accepted, with their columns, rows and missing values."""
    warehouse = Warehouse(spark, sf_dir)
    run_dir = new_run_dir(spark, "saved-jobs")
    return run_saved_jobs(
        warehouse.table("job_configs"), warehouse.labels(), warehouse.facts(), run_dir
    ).drop("reason")


def feature_job_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dictionary's derived features, returning one row per observation point and feature."""
    warehouse = Warehouse(spark, sf_dir)
    return _declared_features(
        warehouse, warehouse.dictionary().derived_features(), "double"
    )


def feature_job_coded_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the value and flip counts encoded in dictionary entry names, one row per observation point and feature."""
    warehouse = Warehouse(spark, sf_dir)
    return _declared_features(
        warehouse, warehouse.dictionary().coded_features(), "bigint"
    )


def _declared_features(
    tables: Warehouse, declarations: Declarations, result_type: str
) -> DataFrame:
    facts = tables.facts(*declarations.plan.attributes)
    run_dir = new_run_dir(tables.spark, "declared-features")
    matrix = build_declared_features(declarations, tables.points(), facts, run_dir)
    return to_long(
        matrix,
        ["entity", "rawtime"],
        declarations.plan.names,
        result_type,
        declarations.plan.storable().names,
    )


def _export_inputs(tables: Warehouse, run_dir: str) -> dict[str, str]:
    """Export the fact log and labels in the job's input format and return the corresponding job settings."""
    for name in ("fact_log", "label_rows"):
        write_delimited(tables.table(name).drop("landed_at"), f"{run_dir}/{name}")
    input_settings = {
        "eavt-path": f"{run_dir}/fact_log",
        "labels-path": f"{run_dir}/label_rows",
        "label-fields": "4",
    }
    return input_settings | {"output-path": f"{run_dir}/matrix"}


def _write_config(
    tables: Warehouse, features: str, aggregates: str, windows: str
) -> str:
    run_dir = new_run_dir(tables.spark, "feature-job")
    settings = {
        **_export_inputs(tables, run_dir),
        "static-features": features,
        "dynamic-features": aggregates,
        "window": windows,
        "force-categorical": "null",
        "null-replacement": "",
    }
    return write_json(tables.spark, settings, f"{run_dir}/job.json").url


def _to_cli_args(settings: dict[str, str]) -> list[str]:
    return [arg for key, value in settings.items() for arg in (f"--{key}", value)]
