"""Central forecast rules and settings, shared by backtests and live forecasts to keep them consistent."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from fadeaway.boosting.settings import BoostSettings, ModelSpec
from fadeaway.operators.panel import PanelSpec

PLAYER_SEASONS = PanelSpec(entity="player_id", period="season", group="team")
KEYS = PLAYER_SEASONS.keys

HORIZONS = (1, 2, 3, 4, 5)
# The targets are the smoothed rating and the raw season rating; the base rating (dpm) is a supporting signal.
TARGETS = ("impact", "actual")
CURRENT_RATING = {"impact": "impact_now", "actual": "actual_now", "dpm": "dpm"}

# Model input columns, in feature array order.
FEATURES = (
    "impact_now",
    "impact_lag1",
    "impact_lag2",
    "age",
    "years_in_league",
    "min_pg",
    "young_improver",
    "total_minutes",
    "minutes_x_games",
    "impact_x_games",
    "dpm_x_games",
    "actual_x_games",
    "impact_x_min_pg",
    "dpm_x_min_pg",
    "actual_x_min_pg",
    "pts_36",
    "ast_36",
    "oreb_36",
    "stl_36",
    "blk_36",
    "ft_pct",
    "team_winpct",
    "dpm",
    "actual_now",
    "actual_lag1",
    "actual_lag2",
)


def forecast_name(target: str, horizon: int, prefix: str = "pred") -> str:
    return f"{prefix}_{target}_{horizon}y"


@dataclass(frozen=True)
class Rules:
    """Settings for transforming raw inputs into features and labels."""

    # Shorter appearances produce noisy per-minute rates.
    min_minutes: float = 10
    # Impact exports with a lower copy number are stale.
    min_file_number: int = 2
    # Allow multiline quoted CSV fields. When disabled, an unclosed quote invalidates only its own line.
    quoted_line_breaks: bool = False
    first_season: int = 2000
    season_length: int = 82
    shortened_seasons: Mapping[int, int] = field(
        default_factory=lambda: {2020: 73, 2021: 72}
    )
    # The low-games flags are set when games played, scaled to a full season, fall below this threshold.
    few_games: float = 50
    # Departed players' labels decay toward this rating quantile; the gap is multiplied by `decay` each season.
    replacement_quantile: float = 0.05
    decay: float = 0.85
    # Approximating medians and replacement levels saves one or two passes over the panel.
    exact_quantiles: bool = True


@dataclass(frozen=True)
class ModelConfig:
    """Model targets, features, hyperparameters and backtest settings."""

    targets: tuple[str, ...] = TARGETS
    horizons: tuple[int, ...] = HORIZONS
    features: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: dict.fromkeys(TARGETS, FEATURES)
    )
    settings: BoostSettings = BoostSettings(increasing=("impact_now", "actual_now"))
    horizon_overrides: Mapping[int, Mapping[str, object]] = field(
        default_factory=lambda: {
            horizon: {"learning_rate": 0.01} for horizon in HORIZONS
        }
    )
    # Half-life of the sample weights, in seasons; None gives uniform weights.
    half_life: float | None = 6
    test_seasons: int = 2
    min_train_seasons: int = 5
    # Exclude labels dated after a fold's first test season from its training set.
    purge: bool = False
    # Exclude the imputed labels of departed players from training.
    survivors_only: bool = False

    def features_of(self, target: str) -> tuple[str, ...]:
        """Return a target's features. Saved models of unconfigured targets use the first target's features."""
        return tuple(
            self.features.get(
                target if target in self.targets else self.targets[0], FEATURES
            )
        )

    def spec(self, target: str, horizon: int) -> ModelSpec:
        """Build a model spec from the target's features and the default settings with horizon overrides applied."""
        return ModelSpec(
            self.features_of(target),
            replace(self.settings, **self.horizon_overrides.get(horizon, {})),
        )

    def overriding(self, **settings) -> "ModelConfig":
        """Return a copy with the given `BoostSettings` fields overridden for every horizon."""
        overrides = {
            horizon: {**self.horizon_overrides.get(horizon, {}), **settings}
            for horizon in self.horizons
        }
        return replace(self, horizon_overrides=overrides)

    def only(self, target: str) -> "ModelConfig":
        return replace(self, targets=(target,))


RULES = Rules()
MODELS = ModelConfig()
