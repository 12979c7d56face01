"""Command-line interface. See ``python -m galesift --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from galesift.plans.folder_run import resync_folders, run_folders
from galesift.queries import (
    auditing,
    deliveries,
    detection,
    folders,
    models,
    reporting,
    streams,
    weather,
)
from galesift.session import session_builder
from galesift.settings import Settings
from galesift.sources.cleaned_csv import CleanedFiles

MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions in `galesift.queries`, keyed by name."""
    return {
        name: function
        for module in (
            detection,
            reporting,
            auditing,
            models,
            weather,
            folders,
            deliveries,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="galesift", description="Find bad readings in wind farms' power series."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser("run", help="clean a tree of park folders")
    run_parser.add_argument(
        "--input", required=True, help="folder that holds one folder per park"
    )
    run_parser.add_argument(
        "--archive", help="forecast archive, for the parks that have no weather file"
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="folder for cleaned files, tables and the summary",
    )
    run_parser.add_argument(
        "--resync",
        action="store_true",
        help="redo only the folders that changed since the last run",
    )
    tunable_fields = [
        field
        for field in fields(Settings)
        if isinstance(field.default, (int, float, str, tuple))
    ]
    for field in tunable_fields:
        flag = "--" + field.name.replace("_", "-")
        flag_kwargs = (
            {"nargs": "*"}
            if isinstance(field.default, tuple)
            else {"type": type(field.default)}
        )
        run_parser.add_argument(
            flag, default=field.default, help=f"default: {field.default}", **flag_kwargs
        )

    query_parser = subparsers.add_parser(
        "query", help="run one job over a folder of input tables"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--tables",
        required=True,
        help="folder that holds production.parquet and the other tables",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    subparsers.add_parser("list", help="list the jobs that `query` can run")

    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(job).splitlines()[0]}"
                for name, job in discover_queries().items()
            )
        )
    elif args.command == "run":
        try:
            settings = Settings(
                **{field.name: getattr(args, field.name) for field in tunable_fields}
            )
        except ValueError as error:
            run_parser.error(str(error))
        spark = session_builder().getOrCreate()
        job = resync_folders if args.resync else run_folders
        summary_df = job(spark, args.input, args.archive, args.output, settings)
        summary_df.drop("fingerprint").orderBy("park_id").show(
            MAX_DISPLAY_ROWS, truncate=False
        )
        if n_stale := CleanedFiles(spark, args.output).stale().count():
            print(
                f"{n_stale} files of earlier runs are no longer current; the table cleaned_files lists them."
            )
    else:
        result_df = discover_queries()[args.name](
            session_builder().getOrCreate(), args.tables
        )
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(MAX_DISPLAY_ROWS)


if __name__ == "__main__":
    main()
