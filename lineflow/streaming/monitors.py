"""Streaming jobs that maintain running aggregates of the prop snapshots."""

from pyspark.sql import DataFrame

from lineflow.operators.lines import line_summaries, merged_lines
from lineflow.operators.quality import hourly_quotes, merged_hours
from lineflow.sources.warehouse import Warehouse
from lineflow.streaming.runner import Poll, follow, run_stream
from lineflow.streaming.summaries import Step, Summaries
from lineflow.tables import CURRENT_LINES, HOURLY_QUOTES, PLAYER_PROPS

LINE_SUMMARIES = Summaries(CURRENT_LINES, merged_lines)
HOURLY_SUMMARIES = Summaries(HOURLY_QUOTES, merged_hours)


def stream_current_lines(
    house: Warehouse, props_path: str, poll: Poll = Poll()
) -> DataFrame:
    """Update and return the opening and current line of every prop series.

    Inactive series add no cost to a micro-batch, and late-arriving snapshots are never dropped.
    """
    _run_prop_summary_stream(house, props_path, line_summaries, LINE_SUMMARIES, poll)
    return current_lines(house)


def current_lines(house: Warehouse) -> DataFrame:
    """Return the opening and current line of every prop series processed so far."""
    return LINE_SUMMARIES.read(house).drop(
        "opening_at", "opening_id", "current_at", "current_id"
    )


def stream_hourly_quotes(
    house: Warehouse, props_path: str, poll: Poll = Poll()
) -> DataFrame:
    """Update and return hourly quote volume, unresolved name counts and delays per bookmaker."""
    _run_prop_summary_stream(house, props_path, hourly_quotes, HOURLY_SUMMARIES, poll)
    return HOURLY_SUMMARIES.read(house)


def _run_prop_summary_stream(
    house: Warehouse, props_path: str, aggregate: Step, summaries: Summaries, poll: Poll
) -> None:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summaries.add(house, aggregate(batch_df), batch_id)

    props_df = follow(house.spark, props_path, PLAYER_PROPS, poll)
    run_stream(house, summaries.recent.name, props_df, process_batch, poll)
