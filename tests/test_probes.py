"""One-at-a-time feature perturbation passes each row to the scoring UDF only once."""

import re
from dataclasses import replace
from fadeaway.jobs.models.saved import stored_model_monotonicity


def get_plan_operators(df, capsys) -> list[str]:
    """Return the physical plan's Generate and ArrowEvalPython operators in reverse execution order."""
    df.explain()
    return re.findall("Generate|ArrowEvalPython", capsys.readouterr().out)


def test_stored_model_monotonicity_scores_in_single_udf_pass(spark, league, capsys):
    assert (
        get_plan_operators(stored_model_monotonicity(spark, league), capsys).count(
            "ArrowEvalPython"
        )
        == 1
    )
