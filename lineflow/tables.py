"""Definitions of all tables that the jobs read or write. ``timestamp_ntz`` columns are in UTC."""

import re
from dataclasses import dataclass, field
from functools import cached_property

_COLUMN_DDL_PATTERN = re.compile(r"(\w+) (\w+(?:\([\d,]+\)|<\w+>)?)( NOT NULL)?")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, key and storage layout.

    ``partition_by`` lists the partition columns, and ``derived`` maps any partition column that is
    not in the schema to its SQL expression. ``bucket_by`` lists the columns that Spark buckets and
    sorts the files by, and ``write_options`` are passed to the Parquet writer.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    derived: dict[str, str] = field(default_factory=dict)
    bucket_by: tuple[str, ...] = ()
    write_options: dict[str, str] = field(default_factory=dict)

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in schema order."""
        return {
            name: data_type
            for name, data_type, _ in _COLUMN_DDL_PATTERN.findall(self.ddl)
        }

    @cached_property
    def required(self) -> frozenset[str]:
        """Names of the NOT NULL columns."""
        return frozenset(
            name
            for name, _, not_null in _COLUMN_DDL_PATTERN.findall(self.ddl)
            if not_null
        )

    def columns_without(self, *names: str) -> str:
        """Return the DDL for all columns except ``names``, without NOT NULL constraints."""
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in self.types.items()
            if name not in names
        )


# Raw ingestion

RAW_RESPONSES = Table(
    "raw_api_responses",
    """response_id bigint NOT NULL, endpoint string NOT NULL, params string, response string,
    fetched_at timestamp_ntz NOT NULL, status string NOT NULL""",
    key=("response_id",),
    partition_by=("endpoint",),
)
PARSED_RESPONSES = Table(
    "parsed_responses",
    """response_id bigint NOT NULL, endpoint string NOT NULL, params string,
    fetched_at timestamp_ntz NOT NULL, status string NOT NULL, usable boolean NOT NULL,
    payload variant""",
    key=("response_id",),
    partition_by=("endpoint",),
)
LOADED_RESPONSES = Table(
    "loaded_responses", "response_id bigint NOT NULL", key=("response_id",)
)
LANDED_FILES = Table("landed_files", "file string NOT NULL", key=("file",))
QUARANTINE = Table(
    "quarantine",
    """target string NOT NULL, reason string NOT NULL, response_id bigint, position array<int>,
    entity_id string, record string""",
    key=("target", "response_id", "position"),
    partition_by=("target",),
)

# Markets

GAMES = Table(
    "games",
    """game_id string NOT NULL, home_team string, away_team string, commence_time timestamp_ntz,
    season string, sport string, nba_game_id string""",
    key=("game_id",),
    partition_by=("start_week",),
    derived={
        "start_week": "nvl(string(trunc(date(commence_time), 'week')), 'undated')"
    },
    # Game ids are unordered, so lookups need a Bloom filter to skip the other weeks' data.
    write_options={
        "parquet.bloom.filter.enabled#game_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)
GAMES_WITH_INSTANTS = Table(
    "games_with_instants",
    GAMES.ddl.replace("timestamp_ntz", "timestamp_ltz"),
    key=GAMES.key,
)
ODDS = Table(
    "odds",
    """odds_id bigint NOT NULL, game_id string, bookmaker string, market_type string,
    outcome_name string, price decimal(10,2), point decimal(10,2), last_update timestamp_ntz,
    fetched_at timestamp_ntz NOT NULL, response_id bigint""",
    key=("game_id", "bookmaker", "market_type", "outcome_name", "last_update"),
)
PLAYER_PROPS = Table(
    "player_props",
    """prop_id bigint NOT NULL, game_id string, bookmaker string, player_name string,
    prop_type string, outcome string, price decimal(10,2), point decimal(10,2),
    nba_player_id bigint, mlb_player_id bigint, last_update timestamp_ntz,
    fetched_at timestamp_ntz NOT NULL, response_id bigint""",
    key=("prop_id",),
    partition_by=("fetch_date",),
    derived={"fetch_date": "CAST(fetched_at AS date)"},
)
# Index of the player_props partitions that contain each game's quotes.
PROP_DAYS = Table(
    "prop_days", "game_id string, fetched_at date", key=("game_id", "fetched_at")
)
# Prop counts by player name and ids. Game and date are kept only where an id may still be resolved.
PROP_TALLY = Table(
    "prop_tally",
    """sport string, player_name string, nba_player_id bigint, mlb_player_id bigint, game_id string,
    fetched_at date, prop_rows bigint""",
    key=(
        "sport",
        "player_name",
        "nba_player_id",
        "mlb_player_id",
        "game_id",
        "fetched_at",
    ),
)
SCORES = Table(
    "scores",
    """game_id string NOT NULL, home_score int, away_score int, completed boolean,
    last_update timestamp_ntz, fetched_at timestamp_ntz NOT NULL""",
    key=("game_id",),
)

# Teams, players and results

TEAMS = Table(
    "teams",
    """team_id bigint NOT NULL, sport string NOT NULL, full_name string NOT NULL,
    abbreviation string NOT NULL, city string, nickname string, conference string, league string,
    division string, fetched_at timestamp_ntz NOT NULL""",
    key=("team_id", "sport"),
)
PLAYERS = Table(
    "players",
    """player_id bigint NOT NULL, sport string NOT NULL, full_name string NOT NULL,
    player_position string, bats string, throws string, team_id bigint, team_abbreviation string,
    is_active boolean, fetched_at timestamp_ntz NOT NULL""",
    key=("player_id", "sport"),
)
NAME_MAPPINGS = Table(
    "player_name_mappings",
    """odds_api_name string NOT NULL, sport string NOT NULL, player_id bigint, confidence double,
    verified boolean NOT NULL, created_at timestamp_ntz NOT NULL""",
    key=("odds_api_name", "sport"),
)
PLAYER_LOGS = Table(
    "player_game_logs",
    """log_id bigint NOT NULL, player_id bigint NOT NULL, nba_game_id string NOT NULL,
    season string NOT NULL, game_date date NOT NULL, matchup string, team_id bigint, wl string,
    minutes_played double, fgm int, fga int, fg_pct double, fg3m int, fg3a int, fg3_pct double,
    ftm int, fta int, ft_pct double, usg_pct double, pts int, reb int, oreb int, dreb int, ast int,
    blk int, stl int, tov int, pf int, plus_minus int, fetched_at timestamp_ntz NOT NULL""",
    key=("player_id", "nba_game_id"),
    bucket_by=("nba_game_id", "player_id"),
)
TEAM_LOGS = Table(
    "team_game_logs",
    """log_id bigint NOT NULL, team_id bigint NOT NULL, team_abbreviation string,
    nba_game_id string NOT NULL, season string NOT NULL, game_date date NOT NULL, matchup string,
    wl string, pts int, plus_minus int, fetched_at timestamp_ntz NOT NULL""",
    key=("team_id", "nba_game_id"),
    bucket_by=("nba_game_id", "team_id"),
)
TEAM_SEASON_STATS = Table(
    "team_season_stats",
    """team_id bigint NOT NULL, season string NOT NULL, team_name string, pace double,
    off_rating double, def_rating double, opp_pts_pg double""",
    key=("team_id", "season"),
)
BATTER_LOGS = Table(
    "mlb_player_game_logs",
    """log_id bigint NOT NULL, player_id bigint, mlb_game_pk string NOT NULL,
    season string NOT NULL, game_date date NOT NULL, matchup string, team_id bigint,
    opponent_team_id bigint, plate_appearances int, at_bats int, hits int, doubles int,
    triples int, home_runs int, rbi int, runs int, walks int, strikeouts int, stolen_bases int,
    total_bases int, fetched_at timestamp_ntz NOT NULL, streamed boolean""",
    key=("player_id", "mlb_game_pk"),
    partition_by=("season",),
    bucket_by=("mlb_game_pk", "player_id"),
)

# State persisted between incremental statistics loads

_INGESTION_METADATA_DDL = (
    "fetched_at timestamp_ntz, response_id bigint, position array<int>"
)
_BATTING_STATS_DDL = """plate_appearances int, at_bats int, hits int, doubles int, triples int, home_runs int,
    rbi int, runs int, walks int, strikeouts int, stolen_bases int, total_bases int"""

SEEN_LISTINGS = Table(
    "seen_final_listings",
    f"""mlb_game_pk string, game_date date, season string, home_team_id bigint,
    away_team_id bigint, matchup string, {_INGESTION_METADATA_DDL}""",
    key=("response_id", "position"),
    bucket_by=("mlb_game_pk",),
)
SEEN_BATTING = Table(
    "seen_batting_entries",
    f"""player_id bigint, mlb_game_pk string, is_home boolean, team_id bigint, {_BATTING_STATS_DDL},
    {_INGESTION_METADATA_DDL}""",
    key=("response_id", "position"),
    bucket_by=("mlb_game_pk",),
)
WAITING_BATTER_LOGS = Table(
    "waiting_batter_logs",
    f"""player_id bigint, mlb_game_pk string, season string, game_date date, matchup string,
    team_id bigint, opponent_team_id bigint, {_BATTING_STATS_DDL}, {_INGESTION_METADATA_DDL}""",
    key=BATTER_LOGS.key,
)
WAITING_PLAYER_LOGS = Table(
    "waiting_player_logs",
    f"measure string, {PLAYER_LOGS.columns_without('log_id', 'fetched_at')}, {_INGESTION_METADATA_DDL}",
    key=(*PLAYER_LOGS.key, "measure"),
)
# Snapshot of the normalized roster names that unresolved names were last matched against.
COMPARED_ROSTER = Table(
    "compared_roster",
    "sport string, form string, player_id bigint",
    key=("sport", "form"),
)

# The tables that can be rebuilt from the raw log alone.
NORMALIZED_TABLES = (
    GAMES,
    ODDS,
    PLAYER_PROPS,
    SCORES,
    TEAMS,
    PLAYERS,
    PLAYER_LOGS,
    TEAM_LOGS,
    TEAM_SEASON_STATS,
    BATTER_LOGS,
)

# Features, models and picks

FEATURE_KEY = ("player_id", "game_id", "prop_type", "bookmaker")
FEATURE_DDL = """player_id bigint, game_id string, prop_type string, bookmaker string,
    player_name string, game_date date NOT NULL, line double, implied_prob_over double,
    line_movement double, rolling_avg_5g double, rolling_avg_10g double, rolling_avg_20g double,
    rolling_std_10g double, is_home boolean, rest_days int, actual_result int,
    actual_stat_value double"""
NBA_FEATURES = Table(
    "nba_features", FEATURE_DDL, FEATURE_KEY, partition_by=("game_date",)
)
MLB_FEATURES = Table(
    "mlb_features", FEATURE_DDL, FEATURE_KEY, partition_by=("game_date",)
)

MODEL_RUNS = Table(
    "model_runs",
    """sport string NOT NULL, model_scope string NOT NULL, version int NOT NULL, parameters string,
    cutoff date, train_rows bigint, val_rows bigint, roc_auc double, accuracy double,
    precision_score double, recall_score double, brier_score double, production_auc double,
    auc_delta double, verdict string, promotion_candidate boolean, inputs array<string>,
    importances array<double>, path string NOT NULL""",
    key=("sport", "model_scope", "version"),
)
# ``earlier`` lists the previous production versions, oldest first.
PRODUCTION_MODELS = Table(
    "production_models",
    "sport string NOT NULL, model_scope string NOT NULL, version int NOT NULL, earlier array<int>",
    key=("sport", "model_scope"),
)
SCORED_PICKS = Table(
    "scored_picks",
    """sport string NOT NULL, game_date date NOT NULL, player_id bigint, game_id string,
    prop_type string, bookmaker string, player_name string, outcome string, line double,
    implied_prob double, model_prob double, edge double, pick_rank int, model_version string""",
    key=("sport", *FEATURE_KEY),
    partition_by=("sport", "game_date"),
)
RECOMMENDATIONS = Table(
    "recommendations",
    """rec_id bigint NOT NULL, player_name string NOT NULL, prop_type string NOT NULL,
    bookmaker string NOT NULL, line decimal(10,2), outcome string, model_prob decimal(6,4),
    implied_prob decimal(6,4), edge decimal(6,4), pick_rank int, model_version string,
    game_date date NOT NULL, scored_at timestamp_ntz NOT NULL, sport string NOT NULL,
    actual_result boolean, actual_stat_value decimal(10,2), settled_at timestamp_ntz""",
    key=("rec_id",),
    partition_by=("sport", "game_date"),
)

# Reporting

UNRESOLVED_NAMES = Table(
    "unresolved_names",
    """sport string, odds_api_name string, best_score double, nearest_player_id bigint,
    prop_rows bigint""",
    key=("sport", "odds_api_name"),
)
UNLINKED_GAMES = Table(
    "unlinked_games",
    "nba_game_id string, home_abbreviation string, away_abbreviation string, link_status string",
    key=("nba_game_id",),
)
MISSING_BOXSCORES = Table(
    "missing_boxscores",
    "mlb_game_pk string, game_date date, matchup string",
    key=("mlb_game_pk",),
)
PLAYER_LOG_VERDICTS = Table(
    "player_log_verdicts",
    "response_id bigint, entry_index int, player_id bigint, nba_game_id string, verdict string",
    key=("response_id", "entry_index"),
)
SKIPPED_MODELS = Table(
    "skipped_models",
    "sport string, step string, model_scope string, reason string",
    key=("sport", "step", "model_scope"),
)
UNGRADED_PICKS = Table(
    "ungraded_picks",
    """rec_id bigint, reason string, sport string, game_date date, player_name string,
    prop_type string""",
    key=("rec_id", "reason"),
)
RECAPS = Table(
    "recaps",
    """sport string, game_date date, picks bigint, resolved bigint, hits bigint, hit_pct int,
    avg_edge double""",
    key=("sport", "game_date"),
)
RECAP_LINES = Table(
    "recap_lines",
    """rec_id bigint, sport string, game_date date, line_no int, player_name string,
    prop_label string, verdict string, line_text string, stat_text string, edge_text string""",
    key=("rec_id",),
)
TOP_PICK_COUNTS = Table(
    "top_pick_counts",
    """sport string NOT NULL, game_date date NOT NULL, prop_type string, picks bigint,
    pick_share double""",
    key=("sport", "game_date", "prop_type"),
    partition_by=("sport", "game_date"),
)
MORNING_REPORTS = Table(
    "morning_reports",
    """sport string NOT NULL, run_date date NOT NULL, section string, item string, outcome string,
    error string""",
    key=("sport", "run_date", "section", "item"),
    partition_by=("sport", "run_date"),
)
MORNING_SETTLEMENTS = Table(
    "morning_settlements",
    "run_date date NOT NULL, rec_id bigint NOT NULL, action string",
    key=("rec_id",),
    partition_by=("run_date",),
)

# Streaming state. Tables with a batch_id are changelogs: the latest row per key is current.

# Each row is a partial aggregate of a series' snapshots; these can be merged in any order.
CURRENT_LINES = Table(
    "current_lines",
    """game_id string, player_name string, prop_type string, bookmaker string, outcome string,
    snapshots bigint, opening_at timestamp_ntz, opening_id bigint, opening_line decimal(10,2),
    current_at timestamp_ntz, current_id bigint, current_line decimal(10,2),
    current_price decimal(10,2), line_movement decimal(10,2), current_prob double,
    batch_id bigint""",
    key=("game_id", "player_name", "prop_type", "bookmaker", "outcome"),
)
HOURLY_QUOTES = Table(
    "hourly_quotes",
    """bookmaker string, hour_start timestamp_ntz, quotes bigint, unresolved bigint, late bigint,
    max_delay_seconds bigint, batch_id bigint""",
    key=("bookmaker", "hour_start"),
)
LISTED_GAMES = Table(
    "listed_games",
    """game_id string, first_fetched_at timestamp_ntz, first_response_id bigint, sport string,
    last_fetched_at timestamp_ntz, last_response_id bigint, home_team string, away_team string,
    commence_time timestamp_ntz, is_new boolean, batch_id bigint""",
    key=("game_id",),
    write_options=GAMES.write_options,
)
DAY_RESULTS = Table(
    "day_results",
    """player_id bigint, game_date date, prop_type string, deciding_game string,
    deciding_log bigint, deciding_stat int, day_stat bigint, batch_id bigint""",
    key=("player_id", "game_date", "prop_type"),
)
SETTLEMENTS = Table(
    "settlements",
    """rec_id bigint, nba_game_id string, actual_stat_value decimal(10,2), actual_result boolean,
    batch_id bigint""",
    key=("rec_id",),
)
LIVE_SERIES = Table(
    "live_series",
    """sport string NOT NULL, game_date date NOT NULL, player_id bigint, game_id string,
    prop_type string, bookmaker string, player_name string, line double, implied_prob_over double,
    line_movement double, batch_id bigint""",
    key=("sport", "game_date", *FEATURE_KEY),
    partition_by=("sport", "game_date"),
)
LIVE_PICKS = Table(
    "live_picks",
    f"publication bigint NOT NULL, {SCORED_PICKS.ddl}",
    key=("publication", *SCORED_PICKS.key),
    partition_by=SCORED_PICKS.partition_by,
)
