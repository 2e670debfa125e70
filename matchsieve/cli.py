"""Command-line interface that runs one job per invocation, manually or from a scheduler."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from matchsieve import commands
from matchsieve.config import ALERT_LEVELS
from matchsieve.errors import MatchsieveError
from matchsieve.jobs import folders, runs, scoring, tables
from matchsieve.reports.search import SORT_COLUMNS
from matchsieve.session import build_session
from matchsieve.sources.warehouse import Warehouse

log = logging.getLogger("matchsieve")

_MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in `argv`, display its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = args.command(Warehouse(build_session(), args.warehouse), args)
    except MatchsieveError as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--warehouse", required=True, help="folder of the tables that jobs write"
    )
    common_parser.add_argument("--data", default=".", help="folder of the input tables")
    common_parser.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="run date"
    )

    parser = ArgumentParser(prog="matchsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, default_seasons: int | None = None
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        if default_seasons:
            subparser.add_argument(
                "--seasons",
                type=int,
                default=default_seasons,
                help="seasons to look back",
            )
        return subparser

    for subparser in (
        add_command("ingest", commands.ingest, runs.FULL_RUN_SEASONS),
        add_command("all", commands.ingest_and_process, runs.FULL_RUN_SEASONS),
    ):
        subparser.add_argument(
            "--league", action="append", help="a code or name; may be repeated"
        )
    league_folder_parser = add_command(
        "league-folder", commands.ingest_league_folder, folders.DEFAULT_SEASONS
    )
    league_folder_parser.add_argument(
        "--code", action="append", help="a league code; may be repeated"
    )
    cup_folder_parser = add_command(
        "cup-folder", commands.ingest_cup_folder, folders.DEFAULT_SEASONS
    )
    cup_folder_parser.add_argument("--mode", choices=folders.CUP_MODES, default="quick")
    for subparser in (league_folder_parser, cup_folder_parser):
        subparser.add_argument("folder", help="where the downloaded files lie")
    add_command("process", commands.process)
    history_group = add_command(
        "process-history", commands.process_history
    ).add_mutually_exclusive_group()
    for flag, table in {
        "refreshed": tables.RAW_HISTORY,
        "merged": tables.CLEAN_HISTORY,
    }.items():
        flag_kwargs = {"dest": "history", "action": "store_const", "const": table}
        history_group.add_argument(
            f"--{flag}", **flag_kwargs, help=f"take the warehouse's {flag} history"
        )
    search_parser = add_command("search", commands.search)
    for subparser in (
        add_command("train", commands.train),
        add_command("score", commands.score),
        search_parser,
    ):
        subparser.add_argument(
            "--model", choices=scoring.MODELS, default=scoring.LEAGUE_MODEL.prefix
        )
    add_command("what-if", commands.what_if)
    for subparser in (
        add_command("weekly", commands.weekly, runs.WEEKLY_SEASONS),
        add_command("monthly", commands.monthly, runs.MONTHLY_SEASONS),
    ):
        subparser.add_argument(
            "--run-id", help="the run to resume; by default that of the run date"
        )
    add_command("explore", commands.explore)
    add_command("dashboard", commands.dashboard)
    add_command("refresh", commands.refresh)
    add_command("merge", commands.merge)
    add_command("rescore", commands.rescore)
    add_command("publish", commands.publish)
    add_command("audit", commands.audit)
    add_command("load-tables", commands.load_tables).add_argument(
        "--own-scores",
        action="store_true",
        help="load the league model's, not the outside ones",
    )
    add_command("alerts", commands.alerts)

    match_parser = add_command("match", commands.show_match)
    match_parser.add_argument(
        "day", type=date.fromisoformat, help="the date of the match"
    )
    match_parser.add_argument("home", help="the home team")
    match_parser.add_argument("away", help="the away team")

    search_parser.add_argument(
        "--league", action="append", help="a league name; may be repeated"
    )
    search_parser.add_argument(
        "--level", action="append", choices=ALERT_LEVELS, help="may be repeated"
    )
    browse_cup_parser = add_command("browse-cup", commands.browse_cup)
    for subparser in (search_parser, browse_cup_parser):
        subparser.add_argument(
            "--team", help="a regular expression to be found in either team"
        )
        subparser.add_argument("--page", type=int, default=1)
    search_parser.add_argument("--sort", choices=SORT_COLUMNS, default="match_date")
    search_parser.add_argument(
        "--ascending", action="store_true", help="show the lowest values first"
    )

    export_parser = add_command("export", commands.export)
    for subparser in (export_parser, add_command("unused", commands.unused)):
        subparser.add_argument(
            "--table", default=tables.LEAGUE_SCORES, help="the warehouse table"
        )
    for subparser in (search_parser, browse_cup_parser, export_parser):
        subparser.add_argument(
            "--season", action="append", help="such as 2024-2025; may be repeated"
        )

    stream_parser = add_command("stream", commands.stream)
    stream_parser.add_argument("live_table", choices=commands.STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )
    return parser
