"""``python -m backglance.queries``: list the predefined queries, or run one and write its result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from backglance.queries import (
    ingest,
    jobs,
    matrices,
    models,
    numeric,
    reports,
    streams,
    windows,
)
from backglance.session import get_session, enable_progress_logging
from backglance.sources.storage import write_table

MODULES = jobs, ingest, windows, matrices, numeric, reports, models, streams


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in the query modules that have a ``(spark, sf_dir)`` signature, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and not name.startswith("_")
        if list(inspect.signature(member).parameters) == ["spark", "sf_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m backglance.queries", description="Run a ready-made query."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in all_queries().items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "tables", help="folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_table(args.query(get_session(), args.tables), args.output)


if __name__ == "__main__":
    enable_progress_logging()
    main()
