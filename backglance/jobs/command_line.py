"""Command-line interface for the feature job."""

import argparse
from collections.abc import Sequence
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from backglance.jobs.feature_job import JobResult, run_feature_job
from backglance.plans.features import PlanError
from backglance.plans.settings import OPTIONAL_SETTINGS, SETTINGS, JobSettings
from backglance.session import get_session, enable_progress_logging
from backglance.sources.location import Location


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="backglance",
        description="Build a point-in-time feature matrix from a fact log and labels.",
        allow_abbrev=False,
    )
    parser.add_argument(
        "-c",
        "--config-path",
        metavar="PATH",
        help="JSON file with all eight settings; non-empty options override it",
    )
    for key, short_flag, help_text in SETTINGS:
        parser.add_argument(
            f"-{short_flag}", f"--{key}", dest=key, metavar="TEXT", help=help_text
        )
    for key, help_text in OPTIONAL_SETTINGS.items():
        parser.add_argument(f"--{key}", dest=key, metavar="TEXT", help=help_text)
    return parser


def read_settings(
    argv: Sequence[str] | None, spark: SparkSession | None = None
) -> JobSettings:
    """Parse the job settings. If they are invalid, exit with a usage message before anything is written."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    config_path = options.pop("config_path")
    read_file = partial(_read_text_file, spark)
    try:
        return JobSettings.resolve(
            read_file(config_path) if config_path else None,
            options,
            read_file=read_file,
        )
    except (PlanError, OSError) as error:
        parser.error(str(error))


def run(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> JobResult:
    """Run the feature job with the given command-line arguments, leaving the Spark session open."""
    settings = read_settings(argv, spark)
    return run_feature_job(spark or get_session(), settings)


def main() -> None:
    enable_progress_logging()
    run()


def _read_text_file(spark: SparkSession | None, path: str) -> str:
    """Read a text file from local disk, or from a shared file system if the path has a URL scheme."""
    if not urlparse(path).scheme:
        return Path(path).read_text(encoding="utf-8")
    location = Location(spark or get_session(), path)
    if not location.exists():
        raise FileNotFoundError(f"no file at {path}")
    return location.read_text()
