"""Forecasts for current players, updated incrementally from streaming game rows using saved models.

A correction must retract its game's contribution to the player's means, to the lag features of their later seasons,
and to the win rate of any team that the new row no longer references. Rather than subtracting old values, each batch
identifies the players and teams it may affect and re-aggregates them from the stored log for the affected eras. It
then runs the batch build's feature code on players whose rows or team win rate changed. All other rows are unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fadeaway.config import KEYS, PLAYER_SEASONS
from fadeaway.functions.numeric import CONTENT_HASH
from fadeaway.operators.columns import summarize
from fadeaway.operators.joins import materialize_lookup, upsert
from fadeaway.operators.keys import last_per_key
from fadeaway.operators.panel import current_rows
from fadeaway.operators.sieves import mark_possible_matches
from fadeaway.plans import features, games, log_totals, panels
from fadeaway.plans.inputs import Inputs
from fadeaway.plans.saved_models import SavedModels
from fadeaway.sources.tables import to_ddl, empty_table
from fadeaway.sources.versions import MergeOnReadTable
from fadeaway.streaming.runner import LiveTable, start
from fadeaway.workspace import materialize, materialize_and_measure

_PLAYER_KEYS = ["era", "player_id"]
_TEAM_KEYS = ["era", "season", "team"]
_DISPLAY_COLUMNS = {
    "team": "string",
    "games": "int",
    "min_pg": "double",
    "team_winpct": "double",
}
_FORECAST_SCHEMA = (
    f"player_id bigint, season int, {to_ddl(_DISPLAY_COLUMNS)}, "
    "forecasts array<struct<target string, horizon int, forecast double>>, basis bigint"
)
_STATIC_INPUTS = ("base", "impact", "actual", "draft_picks")
# When the team is unknown, these features are imputed with a league-wide median, which any row can change.
_LEAGUE_WIDE_FEATURES = {"teammate_dpm", "teammate_impact"}


def _collect_player_totals(totals: DataFrame) -> DataFrame:
    struct_fields = ", ".join(
        name
        for name in totals.columns
        if name not in (*_PLAYER_KEYS, "results", "wins")
    )
    return summarize(
        totals.filter("by_player"),
        _PLAYER_KEYS,
        {"totals": f"sort_array(collect_list(struct({struct_fields})))"},
    )


def _select_team_totals(totals: DataFrame) -> DataFrame:
    return totals.filter("NOT by_player").select(
        *_TEAM_KEYS, "by_player", "results", "wins"
    )


def get_forecast_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table that stores each player's latest panel season and its forecasts.

    The season is null for players with no qualifying games left. Inactive players are retained because the previous
    season becomes current again if a correction empties the latest one.
    """
    return MergeOnReadTable(
        spark,
        f"{folder}/table",
        StructType.fromDDL(_FORECAST_SCHEMA),
        F.lit(0),
        ["player_id"],
    )


class _ForecastStateTables:
    """State tables for the forecast stream: the game log, per-era player and team totals, and the forecasts."""

    def __init__(self, inputs: Inputs, models: SavedModels, folder: str):
        if league_wide_features := _LEAGUE_WIDE_FEATURES.intersection(models.features):
            raise ValueError(
                f"{sorted(league_wide_features)} depend on the whole league, so such models need a rebuild."
            )
        static_inputs = {
            name: materialize_and_measure(getattr(inputs, name), CONTENT_HASH)
            for name in _STATIC_INPUTS
        }
        self._inputs = inputs.with_results(
            **{name: df for name, (df, _) in static_inputs.items()}
        )
        self._models = models
        fingerprint_inputs = (
            [content_hash for _, content_hash in static_inputs.values()],
            models.content_hash(),
            inputs.rules,
        )
        self._basis = F.xxhash64(F.lit(repr(fingerprint_inputs)))

        self._spark = spark = self._inputs.base.sparkSession
        empty_totals = self._sum_up(
            empty_table(spark, "game_logs").withColumn("era", games.game_era())
        )
        self._log = games.open_game_log(spark, f"{folder}/log")
        self._forecasts = get_forecast_table(spark, folder)
        self._players = MergeOnReadTable(
            spark,
            f"{folder}/players",
            _collect_player_totals(empty_totals).schema,
            F.col("era"),
            _PLAYER_KEYS,
        )
        self._teams = MergeOnReadTable(
            spark,
            f"{folder}/teams",
            _select_team_totals(empty_totals).schema,
            F.lit(0),
            _TEAM_KEYS,
        )

    def _sum_up(self, game_log: DataFrame) -> DataFrame:
        return log_totals.log_totals(game_log, self._inputs.rules, within=["era"])

    def _recount(
        self, batch_df: DataFrame, players: DataFrame, teams: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Recompute totals for ``players`` and ``teams`` from the current log. Totals are null if no games remain."""
        game_log = games.parse_season(self._log.read_around(batch_df)).withColumn(
            "era", games.game_era()
        )
        team_keys = teams.withColumnRenamed("team", "team_abbreviation")
        flagged_log = mark_possible_matches(
            game_log, players, _PLAYER_KEYS, "of_player"
        )
        flagged_log = mark_possible_matches(
            flagged_log, team_keys, team_keys.columns, "of_team"
        )
        totals = materialize(self._sum_up(flagged_log.filter("of_player OR of_team")))
        return players.join(
            _collect_player_totals(totals), _PLAYER_KEYS, "left"
        ), teams.join(_select_team_totals(totals), _TEAM_KEYS, "left")

    def _rescore(
        self, players: DataFrame, totals: DataFrame, win_rates: DataFrame
    ) -> None:
        """Recompute and upsert the forecasts for ``players``, building features from their rows only."""
        player_ids = materialize_lookup(players.select("player_id").distinct())

        def filter_to_players(df):
            return df.join(player_ids, "player_id", "left_semi")

        totals = materialize(
            filter_to_players(totals).select("player_id", F.inline("totals"))
        )
        inputs = self._inputs.with_results(
            box_stats=log_totals.box_stats(totals),
            latest_teams=log_totals.latest_teams(totals),
            win_rates=win_rates,
            **{
                name: filter_to_players(getattr(self._inputs, name))
                for name in _STATIC_INPUTS
            },
        )
        feature_table = panels.training_table(
            inputs, [*self._models.features, *_DISPLAY_COLUMNS], labels=False
        )
        predictions = self._models.score(
            self._models.cases_of(
                last_per_key(feature_table, ["player_id"], ["season"]),
                list(_DISPLAY_COLUMNS),
            )
        )
        aggregations = {
            "forecasts": "sort_array(collect_list(struct(target, horizon, forecast)))"
        }
        forecasts = player_ids.join(
            summarize(predictions, [*KEYS, *_DISPLAY_COLUMNS], aggregations),
            "player_id",
            "left",
        )
        self._forecasts.append(forecasts.withColumn("basis", self._basis))

    def catch_up(self) -> None:
        """Rescore stored forecasts that were computed with different models, ratings or rules."""
        stale_forecasts = self._forecasts.read().filter(F.col("basis") != self._basis)
        if not stale_forecasts.isEmpty():
            self._rescore(
                stale_forecasts,
                self._players.read(),
                log_totals.win_rates(self._teams.read()),
            )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the log, totals and forecasts. Retries are idempotent, even after a partial failure.

        Player totals are updated last because they record which teams a player had before a correction.
        """
        self._log.append(batch_df)

        batch_with_era = batch_df.withColumn("era", games.game_era())
        previous_totals = self._players.read()
        players = materialize_lookup(batch_with_era.select(*_PLAYER_KEYS).distinct())
        previous_teams = (
            previous_totals.join(players, _PLAYER_KEYS, "left_semi")
            .select("era", F.inline("totals"))
            .select(*_TEAM_KEYS)
        )
        batch_teams = games.parse_season(batch_with_era).select(
            "era", "season", "team_abbreviation"
        )
        teams = materialize_lookup(
            previous_teams.union(batch_teams).filter("team IS NOT NULL").distinct()
        )
        player_totals, team_totals = self._recount(batch_df, players, teams)
        self._teams.append(team_totals)

        win_rates = materialize(log_totals.win_rates(self._teams.read()))
        scored_players = self._forecasts.read().selectExpr(
            *KEYS, "team", "team_winpct AS scored_at"
        )
        teammates = features.add_win_rate(scored_players, win_rates).filter(
            "team_winpct != scored_at"
        )
        affected_players = players.select("player_id").union(
            teammates.select("player_id")
        )
        self._rescore(
            affected_players,
            upsert(previous_totals, player_totals, _PLAYER_KEYS),
            win_rates,
        )
        self._players.append(player_totals)


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `live_forecasts` at ``folder``: one row per player and saved model for the latest season."""
    current_forecasts = current_rows(
        get_forecast_table(spark, folder).read(), PLAYER_SEASONS
    ).select("*", F.inline("forecasts"))
    return current_forecasts.select(
        *KEYS, "target", "horizon", *_DISPLAY_COLUMNS, "forecast"
    )


def live_forecasts(
    game_logs: DataFrame,
    inputs: Inputs,
    models: SavedModels,
    folder: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Start a stream that updates forecasts from each game's latest pull and the static ``inputs``.

    The static inputs and models are read once at startup. If they have changed, all players are rescored first.
    """
    state_tables = _ForecastStateTables(inputs, models, folder)
    state_tables.catch_up()
    query = start(
        games.to_stored_log_schema(game_logs),
        state_tables.take_in,
        folder,
        trigger_interval,
    )
    return LiveTable(query, lambda: read_forecasts(game_logs.sparkSession, folder))
