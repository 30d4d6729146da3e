"""Box statistics, latest teams and win rates from a single scan of the game log.

Each log row is counted in two grouping sets, by player and by team. Every aggregate has a fixed width, so tasks use
hash aggregation and nothing is sorted until the data is small. Totals are additive across games, which lets a stream
maintain them incrementally and still get the same numbers as a batch build.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.config import KEYS, RULES, Rules
from fadeaway.functions.dates import id_type_digit, parse_event_time
from fadeaway.functions.numeric import stable_parts, sum_of_parts
from fadeaway.operators.columns import derive_columns, summarize, nan_to_null
from fadeaway.plans import games

# The trailing digits of a game ID are packed into one 64-bit integer with the game time, in seconds since year 1.
_SERIAL_DIGITS = 7
_SERIALS = 10**_SERIAL_DIGITS
_MAX_TIME_SENTINEL = 4 * 10**11

_SUM_COLUMNS = [
    f"{name}_{part}"
    for name in games.SEASON_MEANS
    for part in ("coarse", "fine", "count")
]


def _add_game_order(rows: DataFrame) -> DataFrame:
    """Add each player row's game ID prefix (``stem``) and a sort key for the games that share that prefix."""
    has_serial = F.expr(
        rf"by_player AND right(game_id, {_SERIAL_DIGITS}) RLIKE r'^[0-9]{{{_SERIAL_DIGITS}}}'"
    )
    with_time = rows.withColumns(
        {
            "numbered": has_serial,
            "time": F.when(F.col("by_player"), parse_event_time("game_date")),
        }
    )
    seconds = (
        f"coalesce(bigint(time - TIMESTAMP_NTZ '0001-01-01'), {_MAX_TIME_SENTINEL})"
    )
    return derive_columns(
        with_time,
        {
            "stem": f"if(numbered, left(game_id, length(game_id) - {_SERIAL_DIGITS}), game_id)",
            "game_order": f"{seconds} * {_SERIALS} + if(numbered, int(right(game_id, {_SERIAL_DIGITS})), 0)",
        },
    )


def group_log(
    logs: DataFrame,
    rules: Rules = RULES,
    within: Sequence[str] = (),
    results: bool = True,
) -> DataFrame:
    """Pre-aggregate the log into partial sums and last games per player, season and team, and distinct team results.

    If ``results`` is false, only the ``by_player`` rows are returned.
    """
    with_measures = games.add_measures(nan_to_null(games.parse_season(logs)))
    grouping_sets = "explode(array(true, false))" if results else "true"
    expanded = with_measures.selectExpr(
        "*", "team_abbreviation AS team", f"{grouping_sets} AS by_player"
    )
    is_qualifying = f"by_player AND min >= {rules.min_minutes}D"
    masked_exprs = {
        name: f"if({is_qualifying}, {measure}, NULL)"
        for name, measure in games.SEASON_MEANS.items()
    } | {
        "player_id": "if(by_player, player_id, NULL)",
        "wl": "if(by_player, NULL, wl)",
    }
    aggs = {"game_order": "max(game_order)"}
    for name in games.SEASON_MEANS:
        coarse, fine = stable_parts(name)
        aggs |= {
            f"{name}_coarse": f"sum({coarse})",
            f"{name}_fine": f"sum({fine})",
            f"{name}_count": f"count({name})",
        }
    keys = [*within, "by_player", *KEYS, "team", "stem", "numbered", "wl"]
    serial = f"if(numbered, lpad(string(game_order % {_SERIALS}), {_SERIAL_DIGITS}, '0'), '')"
    last_game = {
        "last_time": f"game_order DIV {_SERIALS}",
        "last_game_id": f"if(by_player, stem || {serial}, NULL)",
    }
    grouped = derive_columns(
        summarize(derive_columns(_add_game_order(expanded), masked_exprs), keys, aggs),
        last_game,
    )
    # The game type digit is part of the ID prefix, so all games in a group have the same type as the last one.
    with_game_type = grouped.withColumn("game_type", id_type_digit("last_game_id"))
    return derive_columns(
        with_game_type, {"games": f"if({games.REGULAR_SEASON}, min_pg_count, 0)"}
    ).drop("game_type")


def log_totals(
    logs: DataFrame, rules: Rules = RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `group_log`, counting each team's ``results`` and ``wins``. ``within`` adds grouping columns."""
    aggs = {name: f"sum({name})" for name in (*_SUM_COLUMNS, "games")} | {
        "results": "count(*)",
        "wins": "count_if(wl = 'W')",
    }
    keys = [*within, "by_player", *KEYS, "team", "last_time", "last_game_id"]
    return summarize(group_log(logs, rules, within), keys, aggs)


def box_stats(totals: DataFrame) -> DataFrame:
    """Compute `games.season_box_stats` from the output of `log_totals` or `group_log`."""
    means = {
        name: f"try_divide({sum_of_parts(f'{name}_coarse', f'{name}_fine')}, sum({name}_count))"
        for name in games.SEASON_MEANS
    }
    return summarize(
        totals.filter("min_pg_count > 0"), KEYS, means | {"games": "int(sum(games))"}
    )


def latest_teams(totals: DataFrame) -> DataFrame:
    """Compute `games.latest_teams` from the output of `log_totals` or `group_log`."""
    latest = summarize(
        totals.filter("by_player"),
        KEYS,
        {"latest": "max(struct(last_time, last_game_id, team))"},
    )
    return latest.selectExpr(*KEYS, "latest.team", "latest.last_game_id AS game_id")


def win_rates(totals: DataFrame) -> DataFrame:
    """Compute `games.team_win_rates` from the output of `log_totals`."""
    teams = totals.filter("NOT by_player AND team IS NOT NULL AND results > 0")
    aggs = {
        "results": "sum(results)",
        "wins": "sum(wins)",
        "team_winpct": "sum(wins) / sum(results)",
    }
    return summarize(teams, ["season", "team"], aggs)
