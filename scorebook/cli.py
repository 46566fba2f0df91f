"""Command-line interface: `scorebook JOB DATA_DIR [options]`, with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from scorebook.defaults import SEASON_YEARS
from scorebook.jobs import all_jobs
from scorebook.session import build_session
from scorebook.streaming.runner import TriggerConfig


def _parse_season_years(pairs: str) -> dict[str, str]:
    return SEASON_YEARS | dict(pair.split("=") for pair in pairs.split(","))


def _parse_rates(pairs: str) -> dict[str, float]:
    return {
        name: float(rate)
        for name, rate in (pair.split("=") for pair in pairs.split(","))
    }


# The argparse settings for each optional job parameter.
_OPTIONS = {
    "out_dir": {
        "help": "folder for the written tables; give it again to resume or refresh"
    },
    "response_dir": {
        "help": "folder in which response files arrive, if not in the input folder"
    },
    "history_dir": {
        "help": "folder for drafts and replaced files, if not beside the output"
    },
    "buckets": {"type": int, "help": "files to spread the leagues of each table over"},
    "max_week": {"type": int, "help": "last week to extract"},
    "years": {"type": int, "nargs": "+", "help": "registry years to cover"},
    "season_years": {
        "type": _parse_season_years,
        "help": "further game ids, as ID=YEAR,ID=YEAR",
    },
    "seasons": {"nargs": "+", "help": "game ids to load"},
    "reload": {
        "nargs": "*",
        "help": "game ids to build again; give none to reload nothing",
    },
    "teams": {"nargs": "+", "help": "team keys to extract"},
    "players": {"nargs": "+", "help": "player keys to take stats for"},
    "stage": {"type": int, "help": "1 for the league tables, 2 for the player table"},
    "first_year": {"type": int, "help": "registry year to pull before the others"},
    "stat_names": {
        "nargs": "+",
        "help": "display names of the stats to make columns for",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "end of the first load, as an ISO time",
    },
    "count": {"type": int, "help": "rows to keep per group"},
    "rank": {"type": int, "help": "rank in the standings of the teams to extract"},
    "batch_size": {"type": int, "help": "players per stats request"},
    "one_in": {
        "type": int,
        "help": "a pair must start in at least one in this many lineups",
    },
    "min_similarity": {
        "type": float,
        "help": "lowest share of common players to report",
    },
    "orderings": {
        "type": int,
        "help": "sort orders in which to look for similar drafts",
    },
    "neighbours": {
        "type": int,
        "help": "drafts to compare with on each side in each order",
    },
    "places": {"type": int, "help": "playoff places in a league"},
    "rates": {
        "type": _parse_rates,
        "help": "extra points per unit, as STAT=RATE,STAT=RATE",
    },
    "train_through": {"type": int, "help": "last week to train on"},
    "through_week": {"type": int, "help": "last week to take as known"},
    "gap_minutes": {"type": int, "help": "longest pause within a session"},
    "poll_every": {
        "help": "keep running and look for new files this often, such as '1 minute'"
    },
    "state_partitions": {
        "type": int,
        "help": "partitions of the state of a new stream",
    },
}
# Options combined into the `TriggerConfig` passed as a streaming job's `pace` argument.
_STREAMING_OPTIONS = ("poll_every", "state_partitions")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose subcommands and options are derived from the job signatures."""
    parser = argparse.ArgumentParser(
        "scorebook", description="Fantasy-league jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input")
        subparser.add_argument(
            "--master", help="Spark master URL, unless run by spark-submit"
        )
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
        for parameter in list(inspect.signature(job).parameters)[2:]:
            for option in _STREAMING_OPTIONS if parameter == "pace" else [parameter]:
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[option]
                )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> dict:
    """Parse `argv` into the selected `job`, its keyword arguments and the common options."""
    args = vars(build_parser().parse_args(argv))
    if trigger_options := {
        name: args.pop(name) for name in _STREAMING_OPTIONS if name in args
    }:
        args["pace"] = TriggerConfig(**trigger_options)
    return args


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save or print its result."""
    args = parse_arguments(argv)
    job, master, save, show = (
        args.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("scorebook").setLevel(logging.INFO)
    result = job(build_session(master), **args)
    if save:
        result.write.parquet(save)
    else:
        result.show(show)
