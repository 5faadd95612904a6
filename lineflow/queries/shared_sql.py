"""DuckDB expressions and subqueries shared by multiple queries.

Feed subqueries include an ``arrival`` column that sorts entries in ingestion order.
"""

NBA_STAT = """CASE prop_type WHEN 'player_points' THEN pts WHEN 'player_rebounds' THEN reb
    WHEN 'player_assists' THEN ast WHEN 'player_threes' THEN fg3m
    WHEN 'player_threes_attempts' THEN fg3a END"""
MLB_STAT = """CASE prop_type WHEN 'batter_hits' THEN hits WHEN 'batter_total_bases' THEN total_bases
    WHEN 'batter_home_runs' THEN home_runs END"""
NBA_PROP_TYPES = """['player_assists', 'player_points', 'player_rebounds', 'player_threes',
    'player_threes_attempts']"""
MLB_PROP_TYPES = "['batter_hits', 'batter_home_runs', 'batter_total_bases']"
SPORT_CODE_EXPR = (
    "CASE g.sport WHEN 'basketball_nba' THEN 'NBA' WHEN 'baseball_mlb' THEN 'MLB' END"
)
LOCAL_START = "timezone('America/New_York', timezone('UTC', commence_time))"
LOCAL_DATE = f"{LOCAL_START}::DATE"
OPENING_ORDER = "last_update NULLS LAST, prop_id"
CLOSING_ORDER = "last_update DESC NULLS FIRST, prop_id DESC"

USABLE_RESPONSES = """(
    SELECT * FROM (
        SELECT response_id, endpoint, fetched_at, TRY_CAST(response AS JSON) AS body,
               TRY_CAST(params AS JSON) ->> 'season' AS season,
               TRY_CAST(params AS JSON) ->> 'measure' AS measure,
               TRY_CAST(params AS JSON) ->> 'game_pk' AS game_pk
        FROM raw_api_responses WHERE status = 'success'
    ) WHERE json_type(body) = IF(starts_with(endpoint, 'mlb_api/'), 'OBJECT', 'ARRAY')
)"""


def implied_prob_sql(price: str) -> str:
    """Return SQL that converts American odds to an implied probability."""
    odds = f"{price}::DOUBLE"
    return f"CASE WHEN {odds} > 0 THEN 100 / ({odds} + 100) ELSE abs({odds}) / (abs({odds}) + 100) END"


def json_field(path: str, data_type: str = "VARCHAR", of: str = "e") -> str:
    """Return SQL that casts a JSON field to ``data_type``, or null if it is missing or invalid."""
    return f"TRY_CAST(json_extract_string({of}, '$.{path}') AS {data_type})"


def items(of: str, path: str, alias: str) -> str:
    """Return a FROM item that unnests a JSON path as ``alias``, with 1-based ``<alias>_no``."""
    unnest_expr = f"unnest(json_extract({of}, '{path}'))"
    return f"{unnest_expr} WITH ORDINALITY AS {alias}_list({alias}, {alias}_no)"


def entries_sql(endpoints: str, path: str = "$[*]") -> str:
    """Return SQL that unnests the valid responses from ``endpoints`` into entries ``e``."""
    return f"""(
        SELECT r.* EXCLUDE (body), e, e_no,
               row_number() OVER (ORDER BY fetched_at, response_id, e_no) AS arrival
        FROM (FROM {USABLE_RESPONSES} WHERE endpoint IN ({endpoints})) r, {items("body", path, "e")}
    )"""


def quotes_sql(endpoints: str, on_games: bool) -> str:
    """Return SQL for the quotes in game markets if ``on_games``, else in all other markets."""
    return f"""(
        SELECT response_id, fetched_at, {json_field("id")} AS game_id,
               {json_field("key", of="b")} AS bookmaker, {json_field("key", of="m")} AS market,
               {json_field("name", of="o")} AS name, {json_field("description", of="o")} AS description,
               {json_field("price", "DECIMAL(10,2)", "o")} AS price,
               {json_field("point", "DECIMAL(10,2)", "o")} AS point,
               {json_field("last_update", "TIMESTAMP", "m")} AS last_update,
               [arrival, b_no, m_no, o_no] AS arrival
        FROM {entries_sql(endpoints)}, {items("e", "$.bookmakers[*]", "b")},
             {items("b", "$.markets[*]", "m")}, {items("m", "$.outcomes[*]", "o")}
        WHERE game_id IS NOT NULL AND (market IN ('h2h', 'spreads', 'totals')) = {on_games}
    )"""


def added_odds_sql(endpoints: str, games: str, target: str = "odds") -> str:
    """Return SQL for the deduplicated game quotes for ``games`` that are not yet in ``target``."""
    return f"""(
        FROM {quotes_sql(endpoints, True)} q
        WHERE game_id IN (SELECT game_id FROM {games}) AND NOT EXISTS (
            FROM {target} s WHERE s.game_id = q.game_id AND s.bookmaker = q.bookmaker
              AND market_type = market AND outcome_name = name AND s.last_update = q.last_update)
        QUALIFY bookmaker IS NULL OR name IS NULL OR last_update IS NULL OR 1 = row_number() OVER (
            PARTITION BY game_id, bookmaker, market, name, last_update ORDER BY arrival)
    )"""


def merged_games_sql(endpoints: str, target: str = "games", only: str = "true") -> str:
    """Return SQL for the ``target`` games after upserting the events that match ``only``."""
    return f"""(
        WITH listed AS (
            SELECT {json_field("id")} AS game_id, {json_field("sport_key")} AS sport_key,
                   {json_field("home_team")} AS home, {json_field("away_team")} AS away,
                   {json_field("commence_time", "TIMESTAMP")} AS start, response_id, arrival
            FROM {entries_sql(endpoints)}
        ), newest AS (
            SELECT *, first(sport_key) OVER (PARTITION BY game_id ORDER BY arrival) AS first_sport
            FROM listed WHERE COLUMNS(*) IS NOT NULL AND {only}
            QUALIFY arrival = max(arrival) OVER (PARTITION BY game_id)
        )
        SELECT game_id, coalesce(home, home_team) AS home_team,
               coalesce(away, away_team) AS away_team,
               coalesce(start, commence_time) AS commence_time, season,
               IF(s.game_id IS NULL, first_sport, sport) AS sport, nba_game_id,
               s.game_id IS NULL AS is_new, response_id AS last_response_id
        FROM {target} s FULL JOIN newest USING (game_id)
    )"""


def merged_scores_sql(endpoints: str, games: str, target: str = "scores") -> str:
    """Return SQL for the ``target`` scores after upserting the score updates for ``games``."""
    is_home = f"{json_field('name', of='s')} = {json_field('home_team')}"
    is_away = f"{json_field('name', of='s')} = {json_field('away_team')} AND ({is_home}) IS NOT TRUE"
    home_score, away_score = (
        f"""(SELECT {json_field("score", "INT", "s")} FROM {items("e", "$.scores[*]", "s")}
             WHERE {team_filter} ORDER BY s_no DESC LIMIT 1)"""
        for team_filter in (is_home, is_away)
    )
    return f"""(
        SELECT * EXCLUDE (arrival) REPLACE (
            first(fetched_at) OVER (PARTITION BY game_id ORDER BY arrival) AS fetched_at)
        FROM (
            SELECT *, 0 AS arrival FROM {target}
            UNION ALL
            SELECT {json_field("id")}, {home_score}, {away_score}, coalesce({json_field("completed", "BOOLEAN")}, false),
                   {json_field("last_update", "TIMESTAMP")}, fetched_at, arrival
            FROM {entries_sql(endpoints)} WHERE {json_field("id")} IN (SELECT game_id FROM {games})
        ) QUALIFY arrival = max(arrival) OVER (PARTITION BY game_id)
    )"""


LISTED_TEAMS = f"""(
    FROM (
        SELECT {json_field("id", "BIGINT")} AS team_id, 'NBA' AS sport,
               {json_field("full_name")} AS full_name, {json_field("abbreviation")} AS abbreviation,
               {json_field("city")} AS city, {json_field("nickname")} AS nickname, fetched_at, arrival
        FROM {entries_sql("'nba_api/teams'")}
        UNION ALL BY NAME
        SELECT {json_field("id", "BIGINT")} AS team_id, 'MLB' AS sport, {json_field("name")} AS full_name,
               {json_field("abbreviation")} AS abbreviation, {json_field("league.name")} AS league,
               {json_field("division.name")} AS division, fetched_at, arrival
        FROM {entries_sql("'mlb_api/teams'", "$.teams[*]")}
    ) WHERE team_id IS NOT NULL AND full_name IS NOT NULL AND abbreviation IS NOT NULL
    QUALIFY arrival = max(arrival) OVER (PARTITION BY sport, team_id)
)"""

MERGED_TEAMS = f"""(
    SELECT team_id, sport, n.full_name, n.abbreviation, IF(sport = 'NBA', n.city, t.city) AS city,
           IF(sport = 'NBA', n.nickname, t.nickname) AS nickname, t.conference,
           IF(sport = 'MLB', n.league, t.league) AS league,
           IF(sport = 'MLB', n.division, t.division) AS division, n.fetched_at
    FROM {LISTED_TEAMS} n LEFT JOIN teams t USING (team_id, sport)
    UNION ALL FROM teams ANTI JOIN {LISTED_TEAMS} USING (team_id, sport)
)"""

LISTED_NBA_PLAYERS = f"""(
    SELECT {json_field("PERSON_ID", "BIGINT")} AS player_id, {json_field("DISPLAY_FIRST_LAST")} AS full_name,
           nullif({json_field("POSITION")}, '') AS player_position,
           nullif({json_field("TEAM_ID", "BIGINT")}, 0) AS team_id,
           nullif({json_field("TEAM_ABBREVIATION")}, '') AS team_abbreviation,
           coalesce({json_field("ROSTERSTATUS", "INT")} = 1, false) AS is_active, fetched_at, arrival
    FROM {entries_sql("'nba_api/players'")} WHERE player_id IS NOT NULL AND full_name IS NOT NULL
)"""

LISTED_MLB_PLAYERS = f"""(
    SELECT {json_field("id", "BIGINT")} AS player_id, {json_field("fullName")} AS full_name,
           {json_field("primaryPosition.abbreviation")} AS player_position,
           {json_field("batSide.code")} AS bats, {json_field("pitchHand.code")} AS throws,
           {json_field("currentTeam.id", "BIGINT")} AS team_id,
           coalesce({json_field("active", "BOOLEAN")}, false) AS is_active, fetched_at, season, arrival
    FROM {entries_sql("'mlb_api/players'", "$.people[*]")}
    WHERE player_id IS NOT NULL AND full_name IS NOT NULL
)"""


def merged_mlb_players_sql(teams: str, only: str = "true") -> str:
    """Return SQL for the MLB players after upserting the roster entries that match ``only``."""
    return f"""(
        SELECT * EXCLUDE (sport, season, arrival) FROM (
            SELECT *, 0 AS arrival FROM players WHERE sport = 'MLB'
            UNION ALL BY NAME
            SELECT p.*, abbreviation AS team_abbreviation FROM {LISTED_MLB_PLAYERS} p
            LEFT JOIN {teams} t ON t.team_id = p.team_id AND t.sport = 'MLB' WHERE {only}
        ) QUALIFY arrival = max(arrival) OVER (PARTITION BY player_id)
    )"""


_COUNT_FIELDS = (
    "FGM FGA FG3M FG3A FTM FTA PTS REB OREB DREB AST BLK STL TOV PF PLUS_MINUS".split()
)
_HAS_INVALID_NUMBER = " OR ".join(
    f"({json_field(name)} IS NOT NULL AND {json_field(name, 'DOUBLE')} IS NULL)"
    for name in ["TEAM_ID", "MIN", "FG_PCT", "FG3_PCT", "FT_PCT", *_COUNT_FIELDS]
)

PLAYER_LOG_ENTRIES = f"""(
    SELECT {json_field("PLAYER_ID", "BIGINT")} AS player_id, {json_field("GAME_ID")} AS nba_game_id, season,
           {json_field("GAME_DATE", "DATE")} AS game_date, {json_field("MATCHUP")} AS matchup,
           nullif({json_field("TEAM_ID", "BIGINT")}, 0) AS team_id, {json_field("WL")} AS wl,
           {json_field("MIN", "DOUBLE")} AS minutes_played, {json_field("FG_PCT", "DOUBLE")} AS fg_pct,
           {json_field("FG3_PCT", "DOUBLE")} AS fg3_pct, {json_field("FT_PCT", "DOUBLE")} AS ft_pct,
           {json_field("USG_PCT", "DOUBLE")} AS usg_pct,
           {", ".join(f"{json_field(name, 'INT')} AS {name.lower()}" for name in _COUNT_FIELDS)},
           CASE WHEN player_id IS NULL OR nba_game_id IS NULL OR season IS NULL THEN 'missing_key'
                WHEN game_date IS NULL THEN 'bad_date' WHEN {_HAS_INVALID_NUMBER} THEN 'bad_value'
           END AS fault, measure, response_id, e_no, arrival, fetched_at AS reported_at
    FROM {entries_sql("'nba_api/player_game_logs'")}
)"""


def first_player_logs_sql(only: str = "true") -> str:
    """Return SQL for the first valid Base entry per player and game that matches ``only``."""
    return f"""(
        FROM {PLAYER_LOG_ENTRIES} WHERE measure = 'Base' AND fault IS NULL AND {only}
        QUALIFY arrival = min(arrival) OVER (PARTITION BY player_id, nba_game_id)
    )"""


def first_team_logs_sql(only: str = "true") -> str:
    """Return SQL for the first valid entry per team and game that matches ``only``."""
    return f"""(
        SELECT {json_field("TEAM_ID", "BIGINT")} AS team_id, {json_field("GAME_ID")} AS nba_game_id,
               {json_field("TEAM_ABBREVIATION")} AS team_abbreviation, season,
               {json_field("GAME_DATE", "DATE")} AS game_date, {json_field("MATCHUP")} AS matchup,
               {json_field("WL")} AS wl, {json_field("PTS", "INT")} AS pts,
               {json_field("PLUS_MINUS", "INT")} AS plus_minus, arrival
        FROM {entries_sql("'nba_api/team_game_logs'")}
        WHERE team_id IS NOT NULL AND nba_game_id IS NOT NULL AND season IS NOT NULL
          AND game_date IS NOT NULL AND {only}
        QUALIFY arrival = min(arrival) OVER (PARTITION BY team_id, nba_game_id)
    )"""


SEASON_RATINGS = f"""(
    WITH newest AS (
        SELECT {json_field("TEAM_ID", "BIGINT")} AS team_id, season, measure, e,
               first({json_field("TEAM_NAME")}) OVER (same ORDER BY arrival) AS team_name
        FROM {entries_sql("'nba_api/team_season_stats'")}
        WHERE team_id IS NOT NULL AND season IS NOT NULL
        WINDOW same AS (PARTITION BY team_id, season, measure)
        QUALIFY arrival = max(arrival) OVER same
    )
    SELECT team_id, season, team_name, {json_field("PACE", "DOUBLE")} AS pace,
           {json_field("OFF_RATING", "DOUBLE")} AS off_rating,
           {json_field("DEF_RATING", "DOUBLE")} AS def_rating, opp_pts_pg
    FROM newest LEFT JOIN (
        SELECT team_id, season, {json_field("OPP_PTS", "DOUBLE")} AS opp_pts_pg
        FROM newest WHERE measure = 'Opponent'
    ) USING (team_id, season) WHERE measure = 'Advanced'
)"""

FINAL_GAMES = f"""(
    SELECT {json_field("gamePk", of="g")} AS mlb_game_pk, {json_field("date", "DATE")} AS game_date,
           year(game_date)::VARCHAR AS season,
           {json_field("teams.home.team.id", "BIGINT", "g")} AS home_team_id,
           {json_field("teams.away.team.id", "BIGINT", "g")} AS away_team_id,
           {json_field("teams.away.team.abbreviation", of="g")} || ' @ '
               || {json_field("teams.home.team.abbreviation", of="g")} AS matchup
    FROM {entries_sql("'mlb_api/schedule'", "$.dates[*]")}, {items("e", "$.games[*]", "g")}
    WHERE {json_field("status.abstractGameState", of="g")} = 'Final'
      AND mlb_game_pk IS NOT NULL AND game_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mlb_game_pk ORDER BY arrival, g_no) = 1
)"""


def _batting_field(name: str) -> str:
    return json_field(f"stats.batting.{name}", "INT", "p")


BATTING_ENTRIES = f"""(
    WITH sides AS (
        SELECT game_pk, fetched_at, response_id, unnest([true, false]) AS is_home,
               unnest([body -> '$.teams.home', body -> '$.teams.away']) AS side
        FROM {USABLE_RESPONSES} WHERE endpoint = 'mlb_api/boxscore'
    )
    SELECT {json_field("person.id", "BIGINT", "p")} AS player_id, mlb_game_pk, season, game_date,
           matchup, {json_field("team.id", "BIGINT", "side")} AS team_id,
           IF(is_home, away_team_id, home_team_id) AS opponent_team_id,
           {_batting_field("plateAppearances")} AS plate_appearances, {_batting_field("atBats")} AS at_bats,
           {_batting_field("hits")} AS hits, {_batting_field("doubles")} AS doubles,
           {_batting_field("triples")} AS triples, {_batting_field("homeRuns")} AS home_runs,
           {_batting_field("rbi")} AS rbi, {_batting_field("runs")} AS runs, {_batting_field("baseOnBalls")} AS walks,
           {_batting_field("strikeOuts")} AS strikeouts, {_batting_field("stolenBases")} AS stolen_bases,
           {_batting_field("totalBases")} AS total_bases, fetched_at AS reported_at,
           row_number() OVER (ORDER BY fetched_at, response_id, is_home DESC, p_no) AS arrival
    FROM sides JOIN {FINAL_GAMES} ON mlb_game_pk = game_pk, {items("side", "$.players.*", "p")}
    WHERE player_id IS NOT NULL AND plate_appearances > 0
)"""

BATTER_LINES = f"""(
    SELECT * EXCLUDE (reported_at, arrival) FROM {BATTING_ENTRIES}
    QUALIFY arrival = min(arrival) OVER (PARTITION BY player_id, mlb_game_pk)
)"""


def feature_rows_sql(
    player_col: str,
    logs_table: str,
    game_col: str,
    stat_expr: str,
    prop_types: str,
    label_agg: str,
    cutoff_tables: tuple = (),
) -> str:
    """Return SQL for a sport's feature rows; ``label_agg`` aggregates a day's stats in game order.

    For tables in ``cutoff_tables``, each game date uses only the rows fetched by 15:40 that day.
    """

    def cutoff_filter(table: str, date_expr: str) -> str:
        return (
            f"fetched_at <= {date_expr} + TIME '15:40'"
            if table in cutoff_tables
            else "true"
        )

    return f"""(
        WITH series AS (
            SELECT {player_col} AS player_id, game_id, prop_type, bookmaker, player_name,
                   {LOCAL_DATE} AS game_date, point::DOUBLE AS line,
                   {implied_prob_sql("price")} AS implied_prob_over,
                   (point - first(point) OVER (same ORDER BY {OPENING_ORDER}))::DOUBLE
                       AS line_movement
            FROM player_props JOIN games USING (game_id)
            WHERE outcome = 'Over' AND {player_col} IS NOT NULL AND prop_type IN {prop_types}
              AND commence_time IS NOT NULL AND {cutoff_filter("player_props", LOCAL_DATE)}
            WINDOW same AS (PARTITION BY {player_col}, game_id, prop_type, bookmaker)
            QUALIFY row_number() OVER (same ORDER BY {CLOSING_ORDER}) = 1
        ), paired AS (
            SELECT d.*, l.game_date AS played, {game_col}, log_id, matchup, {stat_expr} AS stat
            FROM (SELECT DISTINCT player_id, game_date, prop_type FROM series) d
            JOIN {logs_table} l USING (player_id) WHERE {cutoff_filter(logs_table, "d.game_date")}
        ), history AS (
            SELECT player_id, game_date, prop_type,
                   avg(stat) FILTER (age <= 5) AS rolling_avg_5g,
                   avg(stat) FILTER (age <= 10) AS rolling_avg_10g,
                   avg(stat) FILTER (age <= 20) AS rolling_avg_20g,
                   stddev_samp(stat) FILTER (age <= 10) AS rolling_std_10g,
                   min(game_date - played) AS rest_days
            FROM (
                SELECT *, row_number() OVER (PARTITION BY player_id, game_date, prop_type
                    ORDER BY played DESC, {game_col} DESC, log_id DESC) AS age
                FROM paired WHERE played < game_date
            ) GROUP BY ALL
        ), same_day AS (
            SELECT player_id, game_date, prop_type,
                   {label_agg}(stat ORDER BY {game_col}, log_id)::DOUBLE AS actual_stat_value,
                   first(matchup ORDER BY {game_col}, log_id) AS matchup
            FROM paired WHERE played = game_date GROUP BY ALL
        )
        SELECT series.*, rolling_avg_5g, rolling_avg_10g, rolling_avg_20g, rolling_std_10g,
               CASE WHEN matchup LIKE '% vs. %' THEN true WHEN matchup LIKE '% @ %' THEN false
               END AS is_home,
               rest_days, (actual_stat_value > line)::INT AS actual_result, actual_stat_value
        FROM series LEFT JOIN history USING (player_id, game_date, prop_type)
        LEFT JOIN same_day USING (player_id, game_date, prop_type)
    )"""


def nba_feature_rows_sql(*cutoff_tables: str) -> str:
    """Return ``feature_rows_sql`` for the NBA."""
    return feature_rows_sql(
        "nba_player_id",
        "player_game_logs",
        "nba_game_id",
        NBA_STAT,
        NBA_PROP_TYPES,
        "first",
        cutoff_tables,
    )


NBA_FEATURE_ROWS = nba_feature_rows_sql()
MLB_FEATURE_ROWS = feature_rows_sql(
    "mlb_player_id",
    "mlb_player_game_logs",
    "mlb_game_pk",
    MLB_STAT,
    MLB_PROP_TYPES,
    "sum",
)

# Unsettled NBA picks before the example run date that can be graded from a game log.
GRADED_NBA_PICKS = f"""(
    SELECT rec_id, nba_game_id, ({NBA_STAT})::DECIMAL(10,2) AS stat, stat > line AS hit
    FROM recommendations r
    JOIN player_name_mappings m ON m.sport = r.sport AND odds_api_name = player_name
    JOIN player_game_logs l ON l.player_id = m.player_id AND l.game_date = r.game_date
    WHERE r.sport = 'NBA' AND settled_at IS NULL AND r.game_date < '2026-04-12' AND hit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY nba_game_id) = 1
)"""
