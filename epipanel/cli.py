"""Command-line interface: ``python -m epipanel`` or ``spark-submit epipanel/__main__.py``."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from epipanel.catalog import discover_jobs
from epipanel.jobs.maintenance import DEFAULT_RETAINED_VERSIONS, run_maintenance
from epipanel.jobs.refresh import OUTPUTS, export_of, refresh_delivery, refresh_tables
from epipanel.plans.checks import EXPECTED_CODELESS_LOCATIONS
from epipanel.reports.published import measures
from epipanel.session import build_session
from epipanel.sources.store import Store

# Job-specific options of ``run``, keyed by job parameter name.
JOB_OPTIONS = {
    "output_dir": "--output",
    "published_dir": "--published",
    "folded_dir": "--folded",
    "deliveries_dir": "--deliveries",
    "batch_bytes": "--batch-bytes",
    "keep": "--keep",
    "lu_id": "--lu-id",
    "seed": "--seed",
    "as_of": "--as-of",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a refresh was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("epipanel").setLevel(logging.INFO)
    return options.command(options)


def _list_command(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _refresh_command(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    refresh_args = (
        options.output_dir,
        options.run_time or dt.datetime.now(dt.UTC),
        options.expected_codeless,
    )
    if options.delivery:
        run = refresh_delivery(spark, options.delivery, options.input, *refresh_args)
    else:
        run = refresh_tables(spark, options.input, *refresh_args)
    run.read("checks").show(truncate=False)
    run.read("manifest").show(truncate=False)
    print(
        f"Published as version {run.number}:"
        if run.notes["published"]
        else "Refused; kept for inspection:"
    )
    print(*(export_of(run, name) for name in OUTPUTS), sep="\n")
    return 0 if run.notes["published"] else 1


def _measures_command(options: argparse.Namespace) -> int:
    store = Store(build_session(options.master), options.store)
    version = store.version(options.version) if options.version else store.latest()
    return _output_result(
        measures(version, options.table, options.where, options.by), options.result
    )


def _retire_command(options: argparse.Namespace) -> int:
    for folder in run_maintenance(
        Store(build_session(options.master), options.store), options.keep
    ).unneeded:
        print(folder)
    return 0


def _run_command(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.name]
    job_kwargs = {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := [
        JOB_OPTIONS[name]
        for name in job_kwargs
        if name not in inspect.signature(job).parameters
    ]:
        raise SystemExit(f"{options.name} does not take {', '.join(unsupported)}")
    return _output_result(
        job(build_session(options.master), options.input, **job_kwargs), options.result
    )


def _output_result(df: DataFrame, path: str | None) -> int:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    session, inputs, store, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    session.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    inputs.add_argument("--input", required=True, help="folder of the input tables")
    store.add_argument(
        "--store", required=True, help="folder that a refresh has published into"
    )
    result.add_argument(
        "--result",
        help="new folder for the result as Parquet; default is to show its first rows",
    )

    parser = argparse.ArgumentParser(
        prog="epipanel", description="Epidemic dashboard tables on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name every job and report").set_defaults(
        command=_list_command
    )

    refresh = subparsers.add_parser(
        "refresh", parents=[session, inputs], help="validate, recompute and publish"
    )
    refresh.add_argument(
        "--output", dest="output_dir", required=True, help="store to publish into"
    )
    refresh.add_argument(
        "--delivery",
        help="folder of the providers' six files, to read in place of their tables",
    )
    refresh.add_argument(
        "--run-time",
        type=dt.datetime.fromisoformat,
        help="ISO time that names the run; default now",
    )
    refresh.add_argument(
        "--expected-codeless",
        type=int,
        default=EXPECTED_CODELESS_LOCATIONS,
        help="locations that have no iso3 code",
    )
    refresh.set_defaults(command=_refresh_command)

    query = subparsers.add_parser(
        "measures", parents=[session, store, result], help="query a published version"
    )
    query.add_argument("--table", choices=("history", "snapshot"), default="snapshot")
    query.add_argument(
        "--where", help="SQL condition on the table's and the dimension's columns"
    )
    query.add_argument(
        "--by", nargs="*", default=[], help="columns to group by, beside the date"
    )
    query.add_argument("--version", type=int, help="default is the current one")
    query.set_defaults(command=_measures_command)

    retire = subparsers.add_parser(
        "retire", parents=[session, store], help="retire old versions; list what can go"
    )
    retire.add_argument(
        "--keep",
        type=int,
        default=DEFAULT_RETAINED_VERSIONS,
        help="number of newest versions to keep",
    )
    retire.set_defaults(command=_retire_command)

    run = subparsers.add_parser(
        "run", parents=[session, inputs, result], help="run one job or report"
    )
    run.add_argument("name", choices=discover_jobs(), metavar="NAME")
    run.add_argument(
        "--output", dest="output_dir", help="store that the job keeps its tables in"
    )
    run.add_argument(
        "--published",
        dest="published_dir",
        help="store that a dashboard report reads instead",
    )
    run.add_argument(
        "--folded", dest="folded_dir", help="store of folded tables to start from"
    )
    run.add_argument(
        "--deliveries",
        dest="deliveries_dir",
        help="folder of raw_file_lines, if not the input folder",
    )
    run.add_argument(
        "--batch-bytes",
        type=int,
        help="most bytes of input that a stream takes in one batch",
    )
    run.add_argument("--keep", type=int, help="number of newest versions to keep")
    run.add_argument("--lu-id", type=int, help="location to drill into")
    run.add_argument("--seed", type=int, help="seed of a sample or a clustering")
    run.add_argument(
        "--as-of",
        type=dt.datetime.fromisoformat,
        help="ISO time up to which revisions count",
    )
    run.set_defaults(command=_run_command)
    return parser
