"""Run a table of saved job configurations against the same facts and labels."""

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backglance.functions.columns import quote_identifier
from backglance.operators.matrix import feature_matrix, replace_nulls
from backglance.plans.features import FeatureColumn, FeaturePlan, PlanError
from backglance.plans.settings import JobSettings, parse_saved_options
from backglance.sources.storage import cached, create_small_dataframe, write_table
from backglance.sources.warehouse import collect_config_rows

log = logging.getLogger(__name__)

CONCURRENT_WRITES = 4
REPORT_SCHEMA = "job_name string, accepted boolean, feature_columns array<string>, n_rows bigint, null_cells bigint, reason string"


def run_saved_jobs(
    configs: DataFrame, labels: DataFrame, facts: DataFrame, output_dir: str
) -> DataFrame:
    """Write each valid job's matrix under ``output_dir``, then write and return a report with one row per job.

    ``configs`` has ``job_name``, ``config_json`` and ``cli_args``. An invalid job is reported with its error and
    does not stop the others. Each job must specify its paths, but they are never accessed.

    The features of all jobs are computed together, so the number of fact scans does not grow with the number of jobs.
    """
    spark = configs.sparkSession
    jobs, errors = _validate_configs(configs)
    unique_features = dict.fromkeys(
        _canonicalize_column(column) for job in jobs.values() for column in job.plan
    )
    shared_names = {
        definition: f"shared_{index}"
        for index, definition in enumerate(unique_features)
    }
    shared_plan = FeaturePlan(
        tuple(
            replace(definition, name=name) for definition, name in shared_names.items()
        )
    )
    label_columns = [
        quote_identifier(name) for name in labels.columns if name != "label_time"
    ]

    with cached(feature_matrix(labels, facts, shared_plan)) as shared_matrix:
        null_counts = (
            F.count_if(F.isnull(name)).alias(name) for name in shared_plan.names
        )
        counts = shared_matrix.agg(F.count("*").alias("n_rows"), *null_counts).first()

        @inheritable_thread_target(spark)
        def write_job_matrix(name: str, job: JobSettings) -> tuple:
            output_plan = job.plan.storable()
            sources = {
                column.name: shared_names[_canonicalize_column(column)]
                for column in output_plan
            }
            matrix = shared_matrix.select(
                *label_columns,
                *(F.col(source).alias(target) for target, source in sources.items()),
            )
            write_table(
                replace_nulls(matrix, output_plan, job.null_replacement),
                matrix_path(output_dir, name),
            )
            return (
                name,
                True,
                job.plan.names,
                counts.n_rows,
                sum(counts[source] for source in sources.values()),
                None,
            )

        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            report = list(pool.map(write_job_matrix, jobs, jobs.values()))

    report += [
        (name, False, None, None, None, reason) for name, reason in errors.items()
    ]
    return write_table(
        create_small_dataframe(spark, report, REPORT_SCHEMA).coalesce(1),
        f"{output_dir}/report",
    )


def matrix_path(output_dir: str, job_name: str) -> str:
    """Return the output path of a job's matrix. The job name is URL-encoded to prevent path traversal."""
    return f"{output_dir}/matrices/job-{quote(job_name, safe='')}"


def _validate_configs(
    configs: DataFrame,
) -> tuple[dict[str, JobSettings], dict[str, str]]:
    jobs, errors = {}, {}
    for name, config_json, cli_args in collect_config_rows(
        configs.select("job_name", "config_json", "cli_args")
    ):
        try:
            jobs[name] = JobSettings.resolve(
                config_json or None,
                parse_saved_options(cli_args or []),
                basic_only=True,
            )
        except PlanError as error:
            errors[name] = str(error)
            log.warning("job %s is invalid: %s", name, error)
    return jobs, errors


def _canonicalize_column(column: FeatureColumn) -> FeatureColumn:
    """Clear the name so features are deduplicated by definition, since jobs may use one name for different features."""
    return replace(column, name="")
