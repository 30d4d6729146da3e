"""Label generation from future values, with imputation for entities that exit the panel."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fadeaway.operators.columns import derive_columns
from fadeaway.operators.panel import PanelSpec, get_latest_period
from fadeaway.operators.quantiles import compute_quantiles
from fadeaway.workspace import materialize_and_measure


def label_name(series: str, horizon: int) -> str:
    return f"target_{series}_{horizon}y"


def raw_label_name(series: str, horizon: int) -> str:
    """Return the name of the column that stores the observed label, before `impute_exit_labels`."""
    return f"raw_{label_name(series, horizon)}"


def row_targets(
    panel: DataFrame,
    spec: PanelSpec,
    series: Mapping[str, str],
    horizons: Sequence[int],
) -> DataFrame:
    """Add a label for each horizon h: the entity's value h rows ahead, skipping missing periods."""
    return derive_columns(
        panel,
        {
            label_name(name, horizon): f"lead({column}, {horizon}) OVER {spec.timeline}"
            for name, column in series.items()
            for horizon in horizons
        },
    )


def calendar_targets(
    panel: DataFrame,
    spec: PanelSpec,
    series: Mapping[str, str],
    horizons: Sequence[int],
) -> DataFrame:
    """Add a label for each horizon h: the entity's value exactly h periods ahead, or null if there is no such row.

    Also drops any ``raw_`` columns that `impute_exit_labels` saved for the labels being replaced.
    """
    labels = {
        label_name(name, horizon): f"""
            max({column}) OVER (
                PARTITION BY {spec.entity} ORDER BY {spec.period}
                RANGE BETWEEN {horizon} FOLLOWING AND {horizon} FOLLOWING)"""
        for name, column in series.items()
        for horizon in horizons
    }
    return derive_columns(
        panel.drop(
            *(raw_label_name(name, horizon) for name in series for horizon in horizons)
        ),
        labels,
    )


def decayed_label_sql(value: str, floor: str, decay: float, horizon: int) -> str:
    """Return SQL that decays ``value`` toward ``floor`` over ``horizon`` periods. A null value yields the floor."""
    return f"{floor} + (coalesce({value}, {floor}) - {floor}) * {decay**horizon!r}D"


def impute_exit_labels(
    panel: DataFrame,
    spec: PanelSpec,
    series: Mapping[str, str],
    horizons: Sequence[int],
    decay: float,
    floor_quantile: float,
    exact: bool = True,
    skip_materialize: bool = False,
) -> DataFrame:
    """Impute labels that are missing because the entity permanently exited before the target period.

    This corrects for survivorship bias. The imputed value decays from the row's own value toward the series'
    ``floor_quantile`` by a factor of ``decay`` per period. Labels beyond the latest period, or in a temporary gap,
    stay null. Imputation always starts from the observed labels, saved in ``raw_`` columns, so it never compounds.

    The panel is materialized, making repeated reads of the result cheap. With ``skip_materialize``, the period and
    series columns are scanned several times instead, so they must be deterministic and cheap to compute.
    """
    panel = derive_columns(
        panel, {"_last_seen": f"max({spec.period}) OVER (PARTITION BY {spec.entity})"}
    )
    if skip_materialize:
        latest_period = get_latest_period(panel, spec)
    else:
        panel, latest_period = materialize_and_measure(panel, f"max({spec.period})")
    floors = compute_quantiles(panel, list(series.values()), floor_quantile, exact)
    existing_columns = set(panel.columns)

    imputed_exprs, observed_exprs = {}, {}
    for name, column in series.items():
        for horizon in horizons:
            label = label_name(name, horizon)
            raw_label = raw_label_name(name, horizon)
            observed_exprs[raw_label] = imputed_exprs[label] = (
                raw_label if raw_label in existing_columns else label
            )
            if floors[column] is not None:
                has_exited = f"{spec.period} + {horizon} BETWEEN _last_seen + 1 AND {latest_period}"
                decayed_expr = decayed_label_sql(
                    column, f"{floors[column]!r}D", decay, horizon
                )
                imputed_exprs[label] = (
                    f"coalesce({observed_exprs[raw_label]}, if({has_exited}, {decayed_expr}, NULL))"
                )
    return derive_columns(panel, imputed_exprs | observed_exprs).drop("_last_seen")
