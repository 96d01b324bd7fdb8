"""Command-line interface: ``python -m spatecast list | import | ingest | fetch | run | superseded``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from spatecast.catalog import jobs
from spatecast.models.forest import ForestSettings
from spatecast.models.recurrent import NetworkSettings
from spatecast.plans.csv_folder import ingest_csv_folder
from spatecast.plans.inputs import InputRejectedError, Inputs
from spatecast.plans.landing import import_files
from spatecast.plans.weather import fetch_weather
from spatecast.runtime import build_session
from spatecast.sinks.output import Output
from spatecast.sources.weather_service import WeatherService

# Optional job parameter -> feature name shown in the error when a job does not support it.
_OPTIONAL_FEATURES = {
    "strict": "strict mode",
    "forests": "forest",
    "networks": "network",
}


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _list(_: argparse.Namespace) -> None:
    for name, job in sorted(jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _handle_import(options: argparse.Namespace) -> None:
    rejected_df = import_files(build_session(), options.landing, options.data)
    if not rejected_df.isEmpty():
        print("Some files were refused:")
        rejected_df.show(truncate=False)


def _handle_ingest(options: argparse.Namespace) -> None:
    ingest_csv_folder(build_session(), options.folder, out_dir=options.out)


def _handle_fetch(options: argparse.Namespace) -> None:
    service = WeatherService(
        options.forecast_url, options.archive_url, options.connections
    )
    responses_df = fetch_weather(
        Inputs(build_session(), options.data, options.run_at), service
    )
    responses_df.groupBy("endpoint", "status").count().orderBy(
        "endpoint", "status"
    ).show()


def _handle_run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    params = inspect.signature(job).parameters
    kwargs = {
        "out_dir": options.out,
        "run_at": options.run_at,
        "strict": options.strict,
        "forests": options.trees and ForestSettings(trees=options.trees),
        "networks": options.epochs and NetworkSettings(epochs=options.epochs),
    }
    for name, feature in _OPTIONAL_FEATURES.items():
        if kwargs[name] and name not in params:
            raise SystemExit(f"{options.job} has no {feature}.")
    spark = build_session()
    result_df = job(
        spark,
        options.data,
        **{name: value for name, value in kwargs.items() if value and name in params},
    )
    if "out_dir" not in params:
        result_df = Output(spark, options.out).table(options.job).replace(result_df)
    if options.show:
        result_df.show(options.show)


def _handle_superseded(options: argparse.Namespace) -> None:
    for folder in Output(build_session(), options.out).superseded():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spatecast", description="Daily river-level forecasts on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="name and describe the jobs").set_defaults(
        action=_list
    )

    import_cmd = commands.add_parser(
        "import", help="turn a folder of CSV, JSON and map files into raw tables"
    )
    import_cmd.add_argument(
        "--landing", required=True, help="the folder of plain files"
    )
    import_cmd.add_argument(
        "--data", required=True, help="a new folder for the raw tables"
    )
    import_cmd.set_defaults(action=_handle_import)

    ingest_cmd = commands.add_parser(
        "ingest", help="clean a folder of gauge and climate files into one daily table"
    )
    ingest_cmd.add_argument(
        "--folder",
        required=True,
        help="holds gauge_<upload>_<watershed>.csv and the like",
    )
    ingest_cmd.add_argument(
        "--out", required=True, help="the folder for results; a rerun replaces them"
    )
    ingest_cmd.set_defaults(action=_handle_ingest)

    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument("--data", required=True, help="the folder of raw tables")
    common_args.add_argument(
        "--run-at",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO run instant (default: now)",
    )

    fetch_cmd = commands.add_parser(
        "fetch",
        parents=[common_args],
        help="add today's weather answers to the raw tables",
    )
    fetch_cmd.add_argument(
        "--forecast-url", required=True, help="the weather service's forecast endpoint"
    )
    fetch_cmd.add_argument(
        "--archive-url", required=True, help="the weather service's archive endpoint"
    )
    fetch_cmd.add_argument(
        "--connections",
        type=_parse_positive_int,
        default=WeatherService.connections,
        help="requests at a time",
    )
    fetch_cmd.set_defaults(action=_handle_fetch)

    run_cmd = commands.add_parser("run", parents=[common_args], help="run one job")
    run_cmd.add_argument(
        "job",
        choices=sorted(jobs()),
        metavar="job",
        help="a name from the list command",
    )
    run_cmd.add_argument(
        "--out", required=True, help="the folder for results; a rerun replaces them"
    )
    run_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on refused input instead of reporting it",
    )
    run_cmd.add_argument(
        "--trees",
        type=_parse_positive_int,
        help=f"trees per forest (default: {ForestSettings.trees})",
    )
    run_cmd.add_argument(
        "--epochs",
        type=_parse_positive_int,
        help=f"most epochs per network (default: {NetworkSettings.epochs})",
    )
    run_cmd.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many result rows",
    )
    run_cmd.set_defaults(action=_handle_run)

    superseded_cmd = commands.add_parser(
        "superseded", help="print the table folders that are no longer read"
    )
    superseded_cmd.add_argument("--out", required=True, help="the folder of results")
    superseded_cmd.set_defaults(action=_handle_superseded)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. If strict mode rejects the input, exit with the reason and a non-zero status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except InputRejectedError as exc:
        raise SystemExit(str(exc)) from exc
