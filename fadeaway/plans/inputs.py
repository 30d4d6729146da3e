"""The five input tables of a build, cleaned and aggregated by season."""

from collections.abc import Callable
from copy import copy
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from fadeaway.config import RULES, Rules
from fadeaway.plans import games, log_totals, ratings
from fadeaway.plans.extra_columns import pack_extras
from fadeaway.sources.tables import read_optional_table, read_table
from fadeaway.workspace import materialize, materialize_to_parquet

_RATINGS = ("base", "impact", "actual")
_ROLLUPS = {
    "box_stats": log_totals.box_stats,
    "latest_teams": log_totals.latest_teams,
    "win_rates": log_totals.win_rates,
}


class Inputs:
    """Lazily loads raw tables by name through ``read``, so a job reads only the tables it uses."""

    def __init__(self, read: Callable[[str], DataFrame], rules: Rules = RULES):
        self.read = read
        self.rules = rules
        self._given = frozenset()

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, rules: Rules = RULES
    ) -> "Inputs":
        """Create inputs that read from ``data_dir``. The actual ratings table is optional."""

        def read(name):
            return (read_optional_table if name == "actual_exports" else read_table)(
                spark, data_dir, name
            )

        return cls(read, rules)

    def replacing(self, **tables: DataFrame) -> "Inputs":
        """Return new inputs with the given raw tables overridden."""
        return Inputs(
            lambda name: tables[name] if name in tables else self.read(name), self.rules
        )

    def with_results(self, **results: DataFrame) -> "Inputs":
        """Return a copy that uses precomputed cleaned ratings or roll-ups instead of deriving them from raw tables."""
        updated = copy(self)
        updated._given = self._given.union(results)
        for name, df in results.items():
            setattr(updated, name, df)
        return updated

    def rolled_up(self) -> "Inputs":
        """Return inputs with all roll-ups not already supplied computed from a single eager scan of the game log."""
        if not (missing_rollups := _ROLLUPS.keys() - self._given):
            return self
        aggregate = (
            log_totals.log_totals
            if "win_rates" in missing_rollups
            else partial(log_totals.group_log, results=False)
        )
        totals = materialize(aggregate(self.game_logs, self.rules))
        return self.with_results(
            **{name: _ROLLUPS[name](totals) for name in missing_rollups}
        )

    def with_win_rates(self) -> "Inputs":
        """Return a copy with win rates materialized from four log columns, unless they were already supplied.

        Game results far outnumber player-seasons, and `rolled_up` would shuffle each one twice, padded with the
        player aggregate columns.
        """
        rates = self.win_rates
        if "win_rates" in self._given:
            return copy(self)
        return self.with_results(
            win_rates=materialize_to_parquet(rates.sparkSession, lambda: rates)
        )

    def before(self, season: int) -> "Inputs":
        """Return a copy with the cleaned ratings and roll-ups filtered to seasons before ``season``."""
        filtered = {
            name: getattr(self, name).filter(f"season < {season}")
            for name in (*_RATINGS, *_ROLLUPS)
        }
        return self.with_results(**filtered)

    @cached_property
    def game_logs(self) -> DataFrame:
        return self.read("game_logs")

    @cached_property
    def base_ratings(self) -> DataFrame:
        """The raw base ratings, with any extra columns packed into a struct."""
        return pack_extras(self.read("base_ratings"))

    @cached_property
    def draft_picks(self) -> DataFrame:
        return self.read("draft_picks")

    @cached_property
    def base(self) -> DataFrame:
        return ratings.clean_base(self.base_ratings)

    @cached_property
    def impact(self) -> DataFrame:
        return ratings.clean_impact(self.read("impact_exports"), self.rules)

    @cached_property
    def actual(self) -> DataFrame:
        return ratings.clean_actual(self.read("actual_exports"))

    @cached_property
    def box_stats(self) -> DataFrame:
        return games.season_box_stats(self.game_logs, self.rules)

    @cached_property
    def latest_teams(self) -> DataFrame:
        return log_totals.latest_teams(log_totals.group_log(self.game_logs, self.rules))

    @cached_property
    def win_rates(self) -> DataFrame:
        return games.team_win_rates(self.game_logs)
