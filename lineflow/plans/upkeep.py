"""Raw API call ingestion, data migrations and table maintenance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.functions.dates import to_instant
from lineflow.operators.joins import broadcast_if_small
from lineflow.plans import intake
from lineflow.session import materialize, create_small_df
from lineflow.sources import archives, raw_log
from lineflow.sources.warehouse import Warehouse
from lineflow.tables import (
    GAMES,
    GAMES_WITH_INSTANTS,
    LANDED_FILES,
    QUARANTINE,
    RAW_RESPONSES,
    RECOMMENDATIONS,
    Table,
)


def land_calls(house: Warehouse, folder: str) -> DataFrame:
    """Append the API calls in a folder of JSON Lines files to the raw log, and return the log.

    Every call, including failures and duplicates, gets a row with an id above all existing ids.
    Ingested files are tracked by path, so re-ingesting one is a no-op; new calls must go in new
    files. Malformed lines are quarantined.
    """
    required_fields = (
        name for name in raw_log.CALL_FIELDS if name in RAW_RESPONSES.required
    )
    is_malformed = F.expr(
        " OR ".join(
            ["damaged IS NOT NULL", *(f"{name} IS NULL" for name in required_fields)]
        )
    )
    with house.transaction():
        lines_df = raw_log.read_landed_calls(house.spark, folder)
        ingested_files_df = broadcast_if_small(house.read(LANDED_FILES))
        lines_df = materialize(lines_df.join(ingested_files_df, "file", "left_anti"))
        house.append(LANDED_FILES, lines_df.select("file").distinct())
        calls_df = lines_df.filter(~is_malformed)
        order_by = ["fetched_at", "file", "line"]
        house.append(
            RAW_RESPONSES,
            intake.assign_serial_ids(house, RAW_RESPONSES, calls_df, order_by),
        )
        malformed_df = lines_df.filter(is_malformed).selectExpr(
            f"'{RAW_RESPONSES.name}' AS target",
            "'damaged_line' AS reason",
            f"nvl(damaged, to_json(struct({', '.join(raw_log.CALL_FIELDS)}))) AS record",
        )
        house.append(
            QUARANTINE,
            malformed_df.subtract(house.read(QUARANTINE).select(*malformed_df.columns)),
        )
    return house.read(RAW_RESPONSES)


def migrate_picks(house: Warehouse, folders: Sequence[str]) -> DataFrame:
    """Overwrite the recommendations table from files of any schema version, and return it."""
    with house.transaction():
        return house.replace(
            RECOMMENDATIONS, archives.read_archived_picks(house.spark, *folders)
        )


def migrate_game_times(house: Warehouse) -> DataFrame:
    """Publish the games with ``commence_time`` as an instant, for readers in any time zone."""
    with house.transaction():
        games_df = house.read(GAMES).withColumn(
            "commence_time", to_instant("commence_time")
        )
        return house.replace(GAMES_WITH_INSTANTS, games_df)


def compact(house: Warehouse, table: Table) -> DataFrame:
    """Compact a table into a single write, removing its dependency on the warehouse's source."""
    with house.transaction():
        return house.replace(table, house.read(table))


def unused_folders(house: Warehouse, table: Table) -> DataFrame:
    """List the folders a table no longer references. Delete them only when no jobs are running."""
    return create_small_df(
        house.spark, zip(house.unused_folders(table)), "folder string"
    )
