"""Per-sport configuration. Operators and jobs take a ``Sport`` instead of branching on sport."""

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineflow.functions.columns import ColumnOrName, case_when
from lineflow.tables import BATTER_LOGS, MLB_FEATURES, NBA_FEATURES, PLAYER_LOGS, Table

MARKET_FEEDS = ("events", "odds", "scores", "player_props")


@dataclass(frozen=True, eq=False)
class Sport:
    """Feeds, tables and business rules for one sport.

    code: sport identifier used in rosters, mappings and picks.
    key: sport identifier used in the odds provider's games.
    player_id: the ``player_props`` column that holds this sport's player IDs.
    log_order: sort columns for a player's games on the same date, official game ID first.
    stats: maps each modelled prop type to the game log column that settles it.
    sums_same_day: whether to sum a stat across same-day games rather than use the first game.
    expiry_days: days after which an open pick expires, or None if picks never expire.
    min_training_rows: higher minimum labelled row counts for specific prop types.
    """

    code: str
    key: str
    market_prefix: str
    stats_endpoints: tuple[str, ...]
    player_id: str
    logs: Table
    features: Table
    log_order: tuple[str, ...]
    stats: dict[str, str]
    sums_same_day: bool
    expiry_days: int | None
    min_training_rows: dict[str, int] = field(default_factory=dict)

    def endpoint(self, feed: str) -> str:
        """Return the raw log endpoint name for one of the odds provider's feeds."""
        return self.market_prefix + feed


NBA = Sport(
    code="NBA",
    key="basketball_nba",
    market_prefix="",
    stats_endpoints=(
        "nba_api/teams",
        "nba_api/players",
        "nba_api/player_game_logs",
        "nba_api/team_game_logs",
        "nba_api/team_season_stats",
    ),
    player_id="nba_player_id",
    logs=PLAYER_LOGS,
    features=NBA_FEATURES,
    log_order=("nba_game_id", "log_id"),
    stats={
        "player_points": "pts",
        "player_rebounds": "reb",
        "player_assists": "ast",
        "player_threes": "fg3m",
        "player_threes_attempts": "fg3a",
    },
    sums_same_day=False,
    expiry_days=7,
)

MLB = Sport(
    code="MLB",
    key="baseball_mlb",
    market_prefix="mlb_",
    stats_endpoints=(
        "mlb_api/teams",
        "mlb_api/players",
        "mlb_api/schedule",
        "mlb_api/boxscore",
    ),
    player_id="mlb_player_id",
    logs=BATTER_LOGS,
    features=MLB_FEATURES,
    log_order=("mlb_game_pk", "log_id"),
    stats={
        "batter_hits": "hits",
        "batter_total_bases": "total_bases",
        "batter_home_runs": "home_runs",
    },
    sums_same_day=True,
    expiry_days=None,
    min_training_rows={"batter_home_runs": 100},
)

SPORTS = (NBA, MLB)


def get_market_endpoints(*feeds: str) -> list[str]:
    """Return the endpoint names of the odds provider's ``feeds`` across all sports."""
    return [sport.endpoint(feed) for sport in SPORTS for feed in feeds]


def sport_code(sport_key: ColumnOrName) -> Column:
    """Map a game's sport key to its sport code, or to null for an unsupported sport."""
    return case_when(sport_key, {sport.key: F.lit(sport.code) for sport in SPORTS})
