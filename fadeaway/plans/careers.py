"""Career analytics: career spans, aging curves and historical rating comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.config import CURRENT_RATING, KEYS, PLAYER_SEASONS, TARGETS, Rules
from fadeaway.operators.columns import derive_columns, stack_values, summarize
from fadeaway.operators.joins import join_lookup
from fadeaway.operators.panel import get_latest_period
from fadeaway.operators.quantiles import compute_quantiles
from fadeaway.operators.ranking import count_higher
from fadeaway.plans.examples import SERIES_KEYS, examples
from fadeaway.workspace import materialize

_AGE_YEARS = "try_cast(floor(age) AS INT)"


def compute_replacement_levels(panel: DataFrame, rules: Rules) -> DataFrame:
    """Return each rating's non-null count and the replacement ``level`` that departed players' ratings decay toward."""
    ratings_df = materialize(panel.select("season", *CURRENT_RATING.values()))
    levels = compute_quantiles(
        ratings_df,
        list(CURRENT_RATING.values()),
        rules.replacement_quantile,
        rules.exact_quantiles,
    )
    count_exprs = {column: f"count({column})" for column in CURRENT_RATING.values()}
    totals_df = summarize(ratings_df, [], {**count_exprs, "latest": "max(season)"})
    levels_df = totals_df.withColumns(
        {f"{name}_level": F.lit(level).cast("double") for name, level in levels.items()}
    )
    unpivot_exprs = (
        {
            "rating": f"'{rating}'",
            "value_count": column,
            "level": f"{column}_level",
            "current_season": "latest",
        }
        for rating, column in CURRENT_RATING.items()
    )
    return stack_values(levels_df, [], unpivot_exprs)


def compute_career_spans(panel: DataFrame) -> DataFrame:
    """Return each player's first and last season, seasons played and missed in that span, and a ``departed`` flag."""
    agg_exprs = {
        "first_season": "min(season)",
        "last_season": "max(season)",
        "seasons": "int(count(*))",
    }
    spans_df = materialize(summarize(panel, ["player_id"], agg_exprs))
    return spans_df.withColumns(
        {
            "missed_seasons": F.expr("last_season - first_season + 1 - seasons"),
            "departed": F.col("last_season")
            < spans_df.agg(F.max("last_season")).scalar(),
        }
    )


def compute_aging_curve(cases: DataFrame) -> DataFrame:
    """Return the mean rating change by target, horizon and age, for all players and for survivors only."""
    valid_df = examples(cases).filter("age IS NOT NULL AND now_value IS NOT NULL")
    return summarize(
        derive_columns(
            valid_df, {"age_years": _AGE_YEARS, "change": "label - now_value"}
        ),
        [*SERIES_KEYS, "age_years"],
        {
            "examples": "count(*)",
            "imputed_examples": "count_if(imputed)",
            "change_all": "avg(change)",
            "change_survivors": "avg(if(imputed, NULL, change))",
        },
    )


def rating_precedents(panel: DataFrame) -> DataFrame:
    """Rank each current rating against the ratings of same-age players in all earlier seasons."""
    wide_df = materialize(
        panel.select(*KEYS, "age", *(CURRENT_RATING[target] for target in TARGETS))
    )
    unpivot_exprs = (
        {"target": f"'{target}'", "now_value": CURRENT_RATING[target]}
        for target in TARGETS
    )
    ratings_df = stack_values(
        wide_df, [*KEYS, f"{_AGE_YEARS} AS age_years"], unpivot_exprs
    ).dropna()
    is_current = F.col("season") == F.lit(get_latest_period(wide_df, PLAYER_SEASONS))
    current_df = ratings_df.filter(is_current)
    history_df = ratings_df.filter(~is_current)

    peer_keys = ["target", "age_years"]
    agg_exprs = {
        "precedents": "count(*)",
        "lowest": "min(now_value)",
        "highest": "max(now_value)",
    }
    joined_df = join_lookup(
        current_df,
        summarize(history_df, peer_keys, agg_exprs),
        peer_keys,
        ["player_id"],
    ).fillna(0, ["precedents"])
    ranked_df = count_higher(
        joined_df,
        history_df,
        peer_keys,
        "now_value",
        ["player_id"],
        "at_least_as_good",
        or_equal=True,
    )
    side_expr = """
        CASE
            WHEN precedents = 0 THEN 'unseen'
            WHEN now_value > highest THEN 'above'
            WHEN now_value < lowest THEN 'below'
            ELSE 'within'
        END"""
    return ranked_df.selectExpr(
        "player_id",
        *peer_keys,
        "now_value",
        "precedents",
        "at_least_as_good",
        "lowest",
        "highest",
        f"{side_expr} AS side",
    )
