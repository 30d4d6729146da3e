"""Assemble each row's model features into one array, ordered by its target's feature list."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fadeaway.config import ModelConfig
from fadeaway.operators.columns import derive_columns, quoted


def feature_array_sql(features: Sequence[str]) -> str:
    """Return SQL that combines the named columns into an array of doubles, preserving nulls."""
    return f"array({', '.join(f'double({quoted(name)})' for name in features)})"


def _case_by_target_sql(config: ModelConfig, build_sql: Callable[[str], str]) -> str:
    """Return SQL that selects the ``build_sql`` expression for the row's ``target``.

    Targets with the same feature list as the first configured target reuse its expression.
    """
    default_target = config.targets[0]
    override_targets = [
        target
        for target in config.targets
        if config.features_of(target) != config.features_of(default_target)
    ]
    when_clauses = " ".join(
        f"WHEN '{target}' THEN {build_sql(target)}" for target in override_targets
    )
    return (
        f"CASE target {when_clauses} ELSE {build_sql(default_target)} END"
        if override_targets
        else build_sql(default_target)
    )


def feature_names_sql(config: ModelConfig) -> str:
    """Return SQL for the array of feature names used by the row's ``target``."""
    return _case_by_target_sql(
        config,
        lambda target: f"array({', '.join(map(repr, config.features_of(target)))})",
    )


def stack_with_features(
    table: DataFrame, config: ModelConfig, stack: Callable[[DataFrame, list], DataFrame]
) -> DataFrame:
    """Unpivot a training table into cases with ``stack``, adding the ``features`` array for each case's ``target``.

    ``stack`` receives the columns to keep. Arrays are built first, so feature names cannot collide with its output.
    """
    array_exprs = {
        f"_features_{target}": feature_array_sql(config.features_of(target))
        for target in config.targets
    }
    cases = stack(derive_columns(table, array_exprs), list(array_exprs))
    return derive_columns(
        cases, {"features": _case_by_target_sql(config, "_features_{}".format)}
    ).drop(*array_exprs)


def add_probes(
    cases: DataFrame,
    config: ModelConfig,
    overrides: Sequence[tuple[str | None, object]],
) -> DataFrame:
    """Add ``probes``, each overriding one named feature with a SQL expression. Derived features are not recomputed.

    A probe is a no-op if the row's target does not use that feature.
    """

    def build_probes_sql(target):
        feature_indices = {
            name: index
            for index, name in reversed(list(enumerate(config.features_of(target))))
        }
        structs = (
            f"named_struct('at', {feature_indices.get(name, -1)}, 'value', double({value}))"
            for name, value in overrides
        )
        return f"array({', '.join(structs)})"

    return derive_columns(
        cases, {"probes": _case_by_target_sql(config, build_probes_sql)}
    )
