"""Command-line interface. Each job is a subcommand with options derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from lineflow import tables
from lineflow.ml import registry
from lineflow.ml.models import Training
from lineflow.plans import (
    feature_store,
    identities,
    incremental_stats,
    markets,
    mlb_stats,
    morning,
    nba_stats,
    picks,
    prop_tally,
    repair,
    replay,
    training,
    upkeep,
)
from lineflow.queries import catalog
from lineflow.session import build_session
from lineflow.sources.warehouse import Warehouse
from lineflow.sports import SPORTS, Sport
from lineflow.streaming import loads, monitors
from lineflow.streaming import picks as live
from lineflow.tables import Table

JOBS: dict[str, Callable] = {
    "land": upkeep.land_calls,
    "market-load": markets.daily_market_load,
    "market-backfill": markets.market_backfill,
    "nba-stats-load": nba_stats.daily_stats_load,
    "nba-stats-backfill": nba_stats.stats_backfill,
    "mlb-stats-load": mlb_stats.daily_stats_load,
    "mlb-stats-backfill": mlb_stats.stats_backfill,
    "stats-load": incremental_stats.load_new_statistics,
    "replay": replay.replay_raw_log,
    "resolve-names": identities.resolve_names,
    "apply-reviews": repair.apply_reviewed_mappings,
    "link-games": identities.link_games,
    "features": feature_store.daily_features,
    "features-backfill": feature_store.backfill_features,
    "refresh-labels": feature_store.refresh_labels,
    "train": training.train_prop_models,
    "train-pooled": training.train_pooled_model,
    "promote": registry.promote_version,
    "roll-back": registry.undo_promotion,
    "score": picks.score_day,
    "settle": picks.settle_picks,
    "morning": morning.morning_run,
    "mlb-morning": morning.mlb_morning_run,
    "migrate-picks": upkeep.migrate_picks,
    "migrate-game-times": upkeep.migrate_game_times,
    "compact": upkeep.compact,
    "recount-props": prop_tally.recount,
    "unused-folders": upkeep.unused_folders,
    "show": Warehouse.read,
    "stream-odds": loads.stream_odds,
    "stream-props": loads.stream_props,
    "stream-games": loads.stream_games,
    "stream-batter-logs": loads.stream_batter_logs,
    "stream-lines": monitors.stream_current_lines,
    "current-lines": monitors.current_lines,
    "stream-hourly": monitors.stream_hourly_quotes,
    "stream-settle": live.stream_settlements,
    "stream-picks": live.stream_live_picks,
}

_DECLARED_TABLES = [
    table for table in vars(tables).values() if isinstance(table, Table)
]
_SUMMARY_TABLES = (
    loads.LISTING_SUMMARIES,
    monitors.LINE_SUMMARIES,
    monitors.HOURLY_SUMMARIES,
    live.DAYS,
    live.GRADES,
    live.SERIES,
)
_LOOKUP_BY_TYPE = {
    Sport: {sport.code: sport for sport in SPORTS},
    Table: {
        table.name: table
        for table in _DECLARED_TABLES + [summary.cold for summary in _SUMMARY_TABLES]
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job or report, then show the first rows of the result or write it to Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lineflow").setLevel(logging.INFO)
    result_df = _run_job(spark or build_session(args.master), args)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=200)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "report":
        query = catalog.QUERIES[args.name]
        return query(
            spark, args.input, **_build_job_kwargs(_get_parameters(query)[2:], args)
        )
    job = JOBS[args.command]
    warehouse = Warehouse(spark, args.output, source=args.input)
    result = job(warehouse, **_build_job_kwargs(_get_parameters(job)[1:], args))
    return (
        registry.summarize_runs(result.models)
        if isinstance(result, Training)
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument("--save", help="a new folder for the result, as Parquet")
    parser = argparse.ArgumentParser(prog="lineflow")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, parents=[common_parser], **_get_help_kwargs(job)
        )
        subparser.add_argument(
            "--input", help="read-only tables that the warehouse starts from"
        )
        subparser.add_argument("--output", required=True, help="the warehouse")
        _add_options(subparser, _get_parameters(job)[1:])
    report_parser = subparsers.add_parser(
        "report", help="Run a query, which never changes its input."
    )
    query_subparsers = report_parser.add_subparsers(
        dest="name", required=True, metavar="QUERY"
    )
    for name, query in catalog.QUERIES.items():
        subparser = query_subparsers.add_parser(
            name, parents=[common_parser], **_get_help_kwargs(query)
        )
        subparser.add_argument(
            "--input", required=True, help="a warehouse or a folder of tables"
        )
        _add_options(subparser, _get_parameters(query)[2:])
    return parser


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(function).replace("``", "")
    return {"help": docstring.splitlines()[0], "description": docstring}


def _add_options(
    parser: argparse.ArgumentParser, parameters: list[inspect.Parameter]
) -> None:
    for parameter in parameters:
        annotation = parameter.annotation
        flag = "--" + parameter.name.replace("_", "-")
        if _is_option_group(annotation):
            _add_options(parser, _get_parameters(annotation))
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            is_sequence = get_origin(annotation) is Sequence
            parser.add_argument(
                flag,
                type=_get_type_converter(
                    get_args(annotation)[0]
                    if is_sequence or isinstance(annotation, UnionType)
                    else annotation
                ),
                nargs="+" if is_sequence else None,
                required=parameter.default is parameter.empty,
                default=parameter.default,
            )


def _build_job_kwargs(
    parameters: list[inspect.Parameter], args: argparse.Namespace
) -> dict:
    def resolve_value(parameter: inspect.Parameter) -> object:
        annotation = parameter.annotation
        if _is_option_group(annotation):
            return annotation(**_build_job_kwargs(_get_parameters(annotation), args))
        return getattr(args, parameter.name)

    return {parameter.name: resolve_value(parameter) for parameter in parameters}


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    def lookup_by_name(name: str) -> object:
        if name not in _LOOKUP_BY_TYPE[annotation]:
            raise argparse.ArgumentTypeError(
                f"choose from {', '.join(_LOOKUP_BY_TYPE[annotation])}"
            )
        return _LOOKUP_BY_TYPE[annotation][name]

    if annotation in _LOOKUP_BY_TYPE:
        return lookup_by_name
    return annotation.fromisoformat if annotation in (date, datetime) else annotation


def _is_option_group(annotation: type) -> bool:
    return is_dataclass(annotation) and annotation not in _LOOKUP_BY_TYPE


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())
