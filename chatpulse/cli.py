"""The command line: list the jobs, run one over stored tables, or run the live application."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from chatpulse import app
from chatpulse.plans.catalog import JOBS
from chatpulse.session import build_session
from chatpulse.streaming.runtime import await_all


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chatpulse").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "run":
        _run_job(parser, args)
    else:
        config = app.AppConfig.load(args.config)
        await_all(*app.start(build_session(args.master), config))


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    params = dict(args.parameters)
    valid_params = list(inspect.signature(job).parameters)[2:]
    if unknown := params.keys() - valid_params:
        parser.error(
            f"{args.job} has no parameter {sorted(unknown)}; it takes {valid_params}"
        )

    result_df = job(build_session(args.master), args.data_dir, **params)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chatpulse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", help="run one job over stored tables")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    run_parser.add_argument(
        "--set",
        dest="parameters",
        metavar="NAME=VALUE",
        type=_parse_parameter,
        action="append",
        default=[],
        help="a parameter of the job, such as output_dir or grace_ms; the value is JSON or text",
    )

    live_parser = subparsers.add_parser(
        "live", help="run the three metrics on a live log"
    )
    live_parser.add_argument("config", help="a TOML file like examples/live.toml")
    return parser
