"""Test multiline CSV records across file splits against Python's CSV writer. All data, valid or not, is synthetic."""

import csv
import io
import random

import pytest

from fadeaway.jobs.inputs.downloads import load_base_rating_files, load_game_log_files
from fadeaway.sources import records
from fadeaway.sources.downloads import read_downloads
from fadeaway.sources.versions import SnapshotTable
from tests.comparing import assert_same_rows
from tests.test_downloads import write_files


@pytest.fixture(autouse=True)
def small_pieces(setting, monkeypatch):
    monkeypatch.setattr(records, "_BLOCK_LINES", 5)
    with setting("spark.sql.files.maxPartitionBytes", "997"), setting(
        "spark.sql.files.openCostInBytes", "1"
    ):
        yield


def test_multiline_records_are_reassembled_across_file_splits(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["\n", "\n", "\r\n", '"', '""', ",", '",', "é ", "7,2020,a,b"]
    rows = [
        (i, 2026, *("".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in "ab"))
        for i in range(300)
    ]
    rows += [
        (300, 2026, "plain", "\n9,2020,looks like,a record" * 200),
        (301, 2026, "last", "one"),
    ]
    for name, line_ending in (("unix", "\n"), ("windows", "\r\n")):
        buf = io.StringIO()
        csv.writer(buf, lineterminator=line_ending).writerows(
            [("player_id", "season", "player_name", "notes"), *rows]
        )
        write_files(tmp_path, {f"{name}/base_ratings.csv": ["﻿" + buf.getvalue()]})
    loaded_df = load_base_rating_files(spark, tmp_path, quoted_line_breaks=True)
    assert_same_rows(
        loaded_df.select("player_id", "season", "player_name", "notes"), rows * 2
    )


def test_malformed_records_are_quarantined_intact_without_affecting_valid_records(
    spark, tmp_path
):
    rejected = {
        "2,x,5'11\"": "invalid quoting",
        ',x,"no\nid"': "no player_id",
        '4,x,"open\n5,x,y': "invalid quoting",
    }
    stray_quote, missing_id, unclosed_quote = rejected
    lines = [
        "PLAYER_ID,SEASON_YEAR,GAME_ID",
        '1,x,"a\nb"',
        stray_quote,
        missing_id,
        '3,x,"c\n\nd"',
        unclosed_quote,
    ]
    write_files(tmp_path, {"game_logs.csv": lines})
    loaded_df = load_game_log_files(
        spark, tmp_path, tmp_path / "out", quoted_line_breaks=True
    )
    assert_same_rows(
        loaded_df.select("player_id", "game_id"), [(1, "a\nb"), (3, "c\n\nd")]
    )
    rejected_df = SnapshotTable(spark, f"{tmp_path}/out/rejected/logs").read()
    assert_same_rows(rejected_df.select("line", "reason"), rejected.items())


def test_raises_when_unclosed_quote_exceeds_max_record_bytes(spark, tmp_path):
    write_files(tmp_path, {"game_logs.csv": ['"open', *["1,2,3"] * 100]})
    with pytest.raises(Exception, match="game_logs.csv has a quote that stays open"):
        records.join_quoted_lines(read_downloads(spark, tmp_path), max_record_bytes=300)
