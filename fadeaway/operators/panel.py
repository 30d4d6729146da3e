"""Time series and peer group features for panel data: a table with one row per entity and period.

Keys are unique, so the size of an entity's window partition is bounded by the number of periods.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.functions.numeric import stable_sum
from fadeaway.operators.columns import (
    derive_columns,
    summarize,
    make_unique_column_name,
)
from fadeaway.operators.joins import join_lookup


@dataclass(frozen=True)
class PanelSpec:
    """The names of a panel's entity, period and group columns."""

    entity: str
    period: str
    group: str

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.period]

    @property
    def timeline(self) -> str:
        """The SQL window specification, partitioned by entity and ordered by period."""
        return f"(PARTITION BY {self.entity} ORDER BY {self.period})"


def align(tables: Sequence[DataFrame], spec: PanelSpec) -> DataFrame:
    """Full outer join tables on entity and period. They must have unique keys and share no other columns.

    Uses a single shuffle by entity regardless of the number of tables. All history and label windows reuse it.
    """
    value_columns = [
        name for table in tables for name in table.columns if name not in spec.keys
    ]
    if duplicate_columns := sorted(
        {name for name in value_columns if value_columns.count(name) > 1}
    ):
        raise ValueError(f"Several of the tables have the columns {duplicate_columns}.")
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    agg_exprs = {f"`{name}`": f"any_value(`{name}`, true)" for name in value_columns}
    return summarize(unioned_df.repartition(spec.entity), spec.keys, agg_exprs)


def join_to_panel(panel: DataFrame, other_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Left join ``other_df`` on entity and period. A panel already partitioned by entity is not shuffled."""
    entity, period = (make_unique_column_name(panel, key) for key in spec.keys)
    renamed_df = other_df.withColumnsRenamed({spec.entity: entity, spec.period: period})
    # Match periods with a range condition: an equality would make Spark shuffle both sides on both join keys.
    condition = F.expr(
        f"{spec.entity} = {entity} AND {spec.period} >= {period} AND {spec.period} <= {period}"
    )
    return panel.join(renamed_df, condition, "left").drop(entity, period)


def add_lags(
    panel: DataFrame,
    spec: PanelSpec,
    series: Mapping[str, str],
    offsets: Sequence[int] = (1, 2),
) -> DataFrame:
    """Add ``<name>_lag<k>`` for each name and column in ``series``: the value lagged by k rows (not periods)."""
    return derive_columns(
        panel,
        {
            f"{name}_lag{offset}": f"lag({column}, {offset}) OVER {spec.timeline}"
            for name, column in series.items()
            for offset in offsets
        },
    )


def differences(panel: DataFrame, name: str, column: str) -> DataFrame:
    """Add ``<name>_delta1`` and ``<name>_delta2``: the current and previous first differences of a lagged series."""
    return derive_columns(
        panel,
        {
            f"{name}_delta1": f"{column} - {name}_lag1",
            f"{name}_delta2": f"{name}_lag1 - {name}_lag2",
        },
    )


def changes(panel: DataFrame, name: str, column: str) -> DataFrame:
    """Add ``<name>_change_1y`` and ``<name>_change_2y``: the current value minus its one-row and two-row lags."""
    return derive_columns(
        panel,
        {f"{name}_change_{lag}y": f"{column} - {name}_lag{lag}" for lag in (1, 2)},
    )


def trend_slope(panel: DataFrame, name: str, column: str) -> DataFrame:
    """Add ``<name>_slope3``: the least-squares slope of a lagged series' last three values, or null if any is null."""
    return derive_columns(
        panel,
        {
            f"{name}_slope3": f"if({name}_lag1 IS NULL, NULL, ({column} - {name}_lag2) / 2)"
        },
    )


def forward_fill(panel: DataFrame, spec: PanelSpec, column: str) -> DataFrame:
    """Forward-fill nulls in ``column`` with each entity's last non-null value."""
    return derive_columns(panel, {column: f"last({column}, true) OVER {spec.timeline}"})


def add_clipped_interactions(
    panel: DataFrame, signals: Mapping[str, str], exposures: Mapping[str, str]
) -> DataFrame:
    """Add ``<signal>_x_<exposure>``: their product, with negative signals clipped to 0 and nulls preserved."""
    return derive_columns(
        panel,
        {
            f"{signal}_x_{exposure}": f"if({signal_expr} <= 0, 0D, {signal_expr}) * {exposure_expr}"
            for signal, signal_expr in signals.items()
            for exposure, exposure_expr in exposures.items()
        },
    )


def add_peer_sums(
    panel: DataFrame, spec: PanelSpec, sums: Mapping[str, str]
) -> DataFrame:
    """Add a leave-one-out sum over the row's group and period for each output name and column in ``sums``.

    Null values count as 0, and a row without a group gets null. Totals are aggregated and joined back because a
    window could be skewed by a group that holds a large share of a period. The panel is scanned more than once.
    """
    group_keys = [spec.period, spec.group]
    value_exprs = {name: f"coalesce({column}, 0D)" for name, column in sums.items()}
    totals_df = (
        panel.filter(f"{spec.group} IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS _members"),
            *(stable_sum(value).alias(name) for name, value in value_exprs.items()),
        )
    )
    joined_df = join_lookup(panel.drop(*sums), totals_df, group_keys, [spec.entity])
    peer_sum_exprs = {
        name: f"if(_members = 1, 0D, {name} - {value})"
        for name, value in value_exprs.items()
    }
    return derive_columns(joined_df, peer_sum_exprs).drop("_members")


def get_latest_period(panel: DataFrame, spec: PanelSpec) -> int | None:
    """Return the panel's latest period, or None if the panel is empty."""
    return panel.agg(F.max(spec.period)).first()[0]


def current_rows(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Filter the panel to its latest period."""
    return panel.filter(F.col(spec.period) == F.lit(get_latest_period(panel, spec)))
