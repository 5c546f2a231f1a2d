"""Command-line interface with one subcommand per job.

Each command is a function whose parameters become CLI options. Those without a default are required.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from firmograph import commands
from firmograph.queries.catalog import all_queries
from firmograph.session import build_session
from firmograph.sources.scratch import scratch_scope


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _positive(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a positive whole number, not {text!r}"
        )
    return int(text)


def _day(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected a date as YYYY-MM-DD, not {text!r}"
        ) from None


_OPTIONS = {
    "feed": {"help": "folder that holds transform/<collection>/<date>"},
    "exports": {"help": "folder that holds exports/"},
    "output": {"help": "folder to write to"},
    "store": {"help": "folder of the job's stored tables"},
    "tree": {"help": "Parquet table of the industry dictionary"},
    "rules": {"help": "Parquet table of the match rules"},
    "index": {"help": "the company index: a Parquet table, or the store that keeps it"},
    "initial": {"help": "Parquet table to start from while the store is empty"},
    "messages": {"help": "files of the message delivery log"},
    "model": {"help": "folder of a model that learn-sectors stored"},
    "weights": {
        "help": "table that learn-weights wrote; by default the hand-set weights"
    },
    "table": {"help": "name of a table in the store"},
    "dates": {"type": _day, "nargs": "+", "help": "load dates to process"},
    "as_of": {"type": _day, "help": "day at which time windows end"},
    "base_load": {
        "type": _day,
        "help": "last load that the stored data already reflects",
    },
    "collection": {"help": "name of the collection"},
    "collections": {"nargs": "+", "help": "names of the collections"},
    "source_format": {"help": "name of a Spark data source"},
    "source_options": {
        "type": _key_and_value,
        "nargs": "+",
        "metavar": "KEY=VALUE",
        "help": "options of the data source; {name} stands for the collection",
    },
    "terms": {"type": _key_and_value, "nargs": "+", "metavar": "COLUMN=VALUE"},
    "fields": {"nargs": "+", "help": "columns to export; by default all"},
    "cut_off": {
        "type": float,
        "help": "epoch seconds before which a document was created",
    },
    "start": {"type": float, "help": "start of the window in epoch seconds, excluded"},
    "end": {"type": float, "help": "end of the window in epoch seconds, excluded"},
    "threshold": {
        "type": float,
        "help": "score that a similar company must exceed, up to 104",
    },
    "province": {"help": "text that the province must start with"},
    "limit": {"type": _positive, "help": "most results to keep"},
    "bucket_size": {"type": _positive, "help": "companies per bucket"},
    "batch_size": {"type": _positive, "help": "most rows per batch"},
    "batch_bytes": {"type": _positive, "help": "most bytes of input per micro-batch"},
    "reviews": {"help": "Parquet table of opinions on which companies are peers"},
    "source": {"help": "Parquet table to read"},
    "name": {
        "choices": sorted(commands.reports.REPORTS),
        "help": "the report to write",
    },
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "tables": {"help": "folder that holds the source tables as <name>.parquet"},
    "interval": {
        "help": "such as '5 minutes'; by default the stream stops when it has caught up"
    },
}


def _add_command(subparsers: argparse._SubParsersAction, command: Callable) -> None:
    summary = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=summary, description=summary
    )
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        required = parameter.default is inspect.Parameter.empty
        option_kwargs = (
            {"required": True} if required else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}", **_OPTIONS[name], **option_kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firmograph", description="Company profiles from crawled JSON feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in commands.COMMANDS:
        _add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("firmograph").setLevel(logging.INFO)
    with scratch_scope():
        command(build_session(command.__name__), **options)
