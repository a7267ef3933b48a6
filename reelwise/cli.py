"""Command-line interface: ``python -m reelwise JOB --input FOLDER --output FOLDER [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from reelwise.errors import InputError
from reelwise.jobs import JOBS
from reelwise.session import build_session
from reelwise.settings import Settings
from reelwise.sources.inputs import default_path
from reelwise.sources.schemas import SCHEMAS
from reelwise.sources.sinks import write_parquet


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text!r}")
    return name, path


class _NamedPathsAction(argparse.Action):
    """Argparse action that collects repeated NAME=PATH options into a dictionary."""

    def __call__(self, parser, namespace, value, option_string=None):
        setattr(
            namespace, self.dest, (getattr(namespace, self.dest) or {}) | dict([value])
        )


_NAMED_PATH_KWARGS = {
    "type": _parse_named_path,
    "action": _NamedPathsAction,
    "metavar": "NAME=PATH",
}

# Job-specific options, keyed by parameter name.
_JOB_OPTIONS = {
    "publisher": {"help": "export the picks of this publisher alone"},
    "lists": {
        **_NAMED_PATH_KWARGS,
        "help": "a model's name and its saved lists; may be repeated",
    },
    "first_day": {"type": int, "help": "first day to rebuild"},
    "last_day": {"type": int, "help": "last day to rebuild"},
    "period_days": {"type": int, "help": "days between snapshots"},
    "first_period": {"type": int, "help": "first period to rebuild"},
    "last_period": {"type": int, "help": "last period to rebuild"},
    "users": {"help": "path of a table of the users to serve"},
    "neighbors": {
        **_NAMED_PATH_KWARGS,
        "help": "a rule, cf or content, and a saved neighbour table",
    },
    "batch_id": {
        "help": "a name for the batch; one that has been merged is not merged again"
    },
    "refit": {"action": "store_true", "help": "replace the saved personas by new ones"},
    "skipped_users": {
        "type": int,
        "help": "heavy viewers per item whose pairs are spared",
    },
    "tolerance": {
        "type": float,
        "help": "how much closer a missed neighbour may be, as a share",
    },
    "max_clusters": {"type": int, "help": "greatest number of clusters to try"},
    "threshold_percents": {
        "type": int,
        "nargs": "+",
        "help": "thresholds to try, in percent",
    },
    "neighbor_counts": {"type": int, "nargs": "+", "help": "neighbour counts to try"},
    "half_lives": {"type": int, "nargs": "+", "help": "half-lives to try, in days"},
    "files_per_batch": {
        "type": int,
        "help": "most files of a stream to take in one batch",
    },
    "poll_seconds": {
        "type": float,
        "help": "keep running, and look for new files this often",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        settings = Settings(
            **{field.name: getattr(args, field.name) for field in fields(Settings)}
        )
        table_paths = _resolve_table_paths(args.input, args.table or {})
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelwise").setLevel(logging.INFO)
    spark = build_session(f"reelwise {args.job}")
    job_kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_keyword_only_parameters(job)
    }
    try:
        result_df = job(spark, table_paths, args.output, settings, **job_kwargs)
    except InputError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.save_result:
        result_df = write_parquet(result_df, f"{args.output}/results/{args.job}")
    if args.show:
        result_df.show(args.show, truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Recommendation and persona jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "--input", help="folder that holds each table as NAME.parquet"
        )
        subparser.add_argument(
            "--table", **_NAMED_PATH_KWARGS, help="a table elsewhere; may be repeated"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for tables, state and reports"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save-result",
            action="store_true",
            help="also write the result to results/JOB",
        )
        for param in _get_keyword_only_parameters(job):
            subparser.add_argument(
                _to_cli_flag(param.name),
                default=param.default,
                **_JOB_OPTIONS[param.name],
            )
        settings_group = subparser.add_argument_group("settings")
        for setting in fields(Settings):
            settings_group.add_argument(
                _to_cli_flag(setting.name),
                type=type(setting.default),
                default=setting.default,
                help=f"{setting.metadata['help']} (default: {setting.default:g})",
            )
    return parser


def _resolve_table_paths(
    input_dir: str | None, overrides: dict[str, str]
) -> dict[str, str]:
    if unknown_tables := overrides.keys() - SCHEMAS.keys():
        raise ValueError(
            f"unknown table {min(unknown_tables)}; the tables are {', '.join(SCHEMAS)}"
        )
    if not input_dir and not overrides:
        raise ValueError("give --input or --table")
    return {
        table: default_path(input_dir, table) for table in SCHEMAS if input_dir
    } | overrides


def _get_keyword_only_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [param for param in parameters if param.kind is param.KEYWORD_ONLY]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
