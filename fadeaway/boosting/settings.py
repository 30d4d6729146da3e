"""Hyperparameters and model specifications for boosting."""

import math
from dataclasses import dataclass

# Maximum combined learning rate of the trees completed in one pass, unless ``parallel_trees`` is set.
_STEP_PER_PASS = 0.24


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for a gradient-boosted model.

    The model minimizes pinball loss at ``quantile`` if set, and squared error otherwise. Features in ``increasing``
    have a monotonic constraint: raising one while holding all others fixed never lowers the forecast.

    ``parallel_trees`` is the number of trees built concurrently, with staggered starts and separate row samples. It
    reduces the number of passes over the data by the same factor; 1 builds trees sequentially. It defaults to the
    highest value that ``learning_rate`` allows without loss of accuracy.
    """

    n_estimators: int = 800
    learning_rate: float = 0.02
    max_depth: int = 4
    subsample: float = 0.6
    colsample_bytree: float = 1.0
    random_state: int = 42
    increasing: tuple[str, ...] = ()
    quantile: float | None = None
    l2_penalty: float = 1.0
    min_leaf_weight: float = 1.0
    max_bins: int = 256
    parallel_trees: int | None = None

    def __post_init__(self):
        checks = {
            "n_estimators must not be negative": self.n_estimators >= 0,
            "learning_rate must be positive": self.learning_rate > 0,
            "max_depth must be between 1 and 7": 1 <= self.max_depth <= 7,
            "subsample must be above 0 and at most 1": 0 < self.subsample <= 1,
            "colsample_bytree must be above 0 and at most 1": 0
            < self.colsample_bytree
            <= 1,
            "random_state must not be negative": self.random_state >= 0,
            "quantile must lie between 0 and 1": self.quantile is None
            or 0 < self.quantile < 1,
            "l2_penalty must not be negative": self.l2_penalty >= 0,
            "max_bins must be between 3 and 256": 3 <= self.max_bins <= 256,
            "parallel_trees must be at least 1": self.parallel_trees is None
            or self.parallel_trees >= 1,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))

    @property
    def tree_size(self) -> int:
        """Array length needed to store a tree's nodes with 1-based indexing."""
        return 2 ** (self.max_depth + 1)

    @property
    def passes_per_tree(self) -> int:
        """One pass per tree level, plus one to compute leaf values when using quantile loss."""
        return self.max_depth + (self.quantile is not None)

    @property
    def trees_at_once(self) -> int:
        return self.parallel_trees or max(
            int(_STEP_PER_PASS / self.learning_rate * self.passes_per_tree), 1
        )

    @property
    def trees_per_pass(self) -> int:
        """Maximum number of trees started in a single pass."""
        return max(
            min(
                math.ceil(self.trees_at_once / self.passes_per_tree), self.n_estimators
            ),
            1,
        )


@dataclass(frozen=True)
class ModelSpec:
    """A model's feature names, in feature array order, and its hyperparameters."""

    features: tuple[str, ...]
    settings: BoostSettings
