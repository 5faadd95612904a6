"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import unicodedata
from collections import Counter
from datetime import UTC
from functools import cache
from zoneinfo import ZoneInfo

SPORT_CODES = {"basketball_nba": "NBA", "baseball_mlb": "MLB"}


@cache
def normalize(name: str) -> str:
    ascii_chars = (
        char for char in unicodedata.normalize("NFKD", name) if char.isascii()
    )
    normalized = "".join(ascii_chars).lower().strip()
    head, separator, tail = normalized.rpartition(" ")
    is_suffix = separator and tail in {"jr", "jr.", "sr", "sr.", "ii", "iii", "iv"}
    return head.strip() if is_suffix else normalized


@cache
def similarity(left: str, right: str) -> float:
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for index, b in enumerate(right):
            row.append(
                prev_row[index] + 1 if a == b else max(prev_row[index + 1], row[index])
            )
    return 200 * row[-1] / (len(left) + len(right)) if left and right else 0.0


def is_similar(left: str, right: str, threshold: int) -> bool:
    """Check the similarity threshold, pruning most pairs early: each unshared character costs an edit."""
    too_different = 100 * len(set(left) ^ set(right)) > (100 - threshold) * len(
        left + right
    )
    return not too_different and similarity(left, right) >= threshold


def count_quoted_names(props: list[dict], games: list[dict]) -> Counter:
    sport_by_game = {game["game_id"]: SPORT_CODES.get(game["sport"]) for game in games}
    name_keys = (
        (sport_by_game.get(prop["game_id"]), prop["player_name"]) for prop in props
    )
    return Counter(key for key in name_keys if None not in key)


def find_best_player_match(
    sport: str, name: str, players: list[dict]
) -> tuple[float, int | None]:
    candidates = [
        (
            similarity(normalize(name), normalize(player["full_name"])),
            -player["player_id"],
        )
        for player in players
        if player["sport"] == sport
    ]
    score, negated_id = max(candidates, default=(0.0, 0))
    return score, -negated_id if score else None


def components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        {
            min(component): component for component in component_by_node.values()
        }.values(),
        key=min,
    )


def match_pairs_greedily(candidates) -> dict:
    """Match ``(cost, left, right)`` candidates one-to-one, lowest cost first."""
    matches = {}
    for _, left, right in sorted(candidates):
        if left not in matches and right not in matches.values():
            matches[left] = right
    return matches


def link_games(team_logs: list[dict], games: list[dict]) -> list[dict]:
    linked_ids = {game["nba_game_id"] for game in games}
    matchups = {
        log["nba_game_id"]: None
        for log in team_logs
        if log["nba_game_id"] not in linked_ids
    }
    for log in sorted(team_logs, key=lambda log: -log["log_id"]):
        text = log["matchup"] or ""
        teams = text.split(" vs. ") if " vs. " in text else text.split(" @ ")[::-1]
        if (
            log["nba_game_id"] in matchups
            and len(teams) == 2
            and all(map(str.strip, teams))
        ):
            matchups[log["nba_game_id"]] = (*map(str.strip, teams), log["game_date"])

    day_offsets = {}
    for game in games:
        match_fields = game["home_team"], game["away_team"], game["commence_time"]
        if game["nba_game_id"] is not None or None in match_fields:
            continue
        game_date = (
            match_fields[2]
            .replace(tzinfo=UTC)
            .astimezone(ZoneInfo("America/New_York"))
            .date()
        )
        for nba_game_id, matchup in matchups.items():
            if matchup and abs((game_date - matchup[2]).days) <= 1:
                if all(
                    matchup[side].lower() in match_fields[side].lower()
                    for side in (0, 1)
                ):
                    day_offsets[nba_game_id, game["game_id"]] = (
                        game_date - matchup[2]
                    ).days
    matches = match_pairs_greedily(
        (abs(offset), *pair) for pair, offset in day_offsets.items()
    )

    def build_link_row(nba_game_id: str, matchup: tuple | None) -> dict:
        offset = day_offsets.get((nba_game_id, matches.get(nba_game_id)))
        status = {None: "unmatched", 0: "same_day"}.get(offset, "adjacent_day")
        return {
            "nba_game_id": nba_game_id,
            "home_abbreviation": matchup and matchup[0],
            "away_abbreviation": matchup and matchup[1],
            "link_status": status if matchup else "unparseable",
            "game_id": matches.get(nba_game_id),
            "day_offset": offset,
        }

    return [build_link_row(*game) for game in matchups.items()]


def fit_isotonic_regression(
    scores: list[float], labels: list[bool]
) -> dict[float, float]:
    """Return the isotonic fit for each distinct score, using the min-max formula."""
    distinct_scores = sorted(set(scores))
    counts = Counter(scores)
    hit_counts = Counter(s for s, label in zip(scores, labels) if label)

    def compute_hit_rate(first: int, last: int) -> float:
        span = distinct_scores[first : last + 1]
        return sum(hit_counts[score] for score in span) / sum(
            counts[score] for score in span
        )

    return {
        score: max(
            min(compute_hit_rate(a, b) for b in range(index, len(distinct_scores)))
            for a in range(index + 1)
        )
        for index, score in enumerate(distinct_scores)
    }


def roc_auc(pdf, score_col: str) -> float:
    """Compute ROC AUC from a pandas DataFrame whose label column is ``actual_result``."""
    positives, negatives = (
        pdf.loc[pdf["actual_result"] == label, score_col].to_numpy() for label in (1, 0)
    )
    return (
        (positives[:, None] > negatives) + (positives[:, None] == negatives) / 2
    ).mean()
