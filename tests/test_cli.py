import pytest

from fadeaway import cli
from fadeaway.jobs.catalog import discover_jobs
from tests.comparing import assert_matches_sql


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_save_option_writes_result_to_parquet(spark, league, tmp_path):
    cli.main(["team_win_rates", league, "--save", f"{tmp_path}/rates"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/rates"), "team_win_rates", league
    )


def test_rules_option_overrides_defaults(spark, league, tmp_path):
    cli.main(
        [
            "game_rates",
            league,
            "--rules",
            '{"min_minutes": 35}',
            "--save",
            f"{tmp_path}/rates",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/rates").selectExpr("min(min)").first()[0] == 35
    )


def test_show_option_prints_top_ranked_row_first(spark, league, capsys):
    cli.main(
        [
            "player_search",
            league,
            "--patterns",
            '["élan"]',
            "--horizon",
            "1",
            "--show",
            "1",
        ]
    )
    (line,) = [line for line in capsys.readouterr().out.splitlines() if "ÉLAN" in line]
    assert line.split("|")[-2].strip() == "1"


def test_compare_players_accepts_names_without_requests_table(spark, league, tmp_path):
    names = '["ÉLAN", "nobody", "#first"]'
    cli.main(
        [
            "compare_players",
            league,
            "--names",
            names,
            "--where",
            "pick_no = 2",
            "--save",
            f"{tmp_path}/picks",
        ]
    )
    assert [
        row.player_name for row in spark.read.parquet(f"{tmp_path}/picks").collect()
    ] == ["#first"]


def test_cli_settings_take_precedence_over_horizon_overrides():
    config = cli.config(
        '{"horizons": [1, 3], "features": {"actual": ["age"]}, "settings": {"learning_rate": 0.1}}'
    )
    spec = config.spec("actual", 3)
    assert (config.horizons, spec.features) == ((1, 3), ("age",))
    assert (spec.settings.learning_rate, spec.settings.n_estimators) == (0.1, 800)
    assert cli.rules('{"shortened_seasons": {"2012": 66}}').shortened_seasons == {
        2012: 66
    }
