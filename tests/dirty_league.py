"""Edge-case rows to add to a league dataset. All rows, including the corrupted downloads, are synthetic."""

from datetime import datetime
from math import nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fadeaway.sources.tables import BOX_SCORE_STATS, SCHEMAS

EDGE_CASE_NAMES = [
    ' Al "Q", Jr. ',
    "",
    "#first",
    "back\\slash",
    'ends in \\"',
    "two\nlines",
    "a\rb",
    "ÉLAN",
    None,
]
# These two names sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_NAMES += ["ｚ", "𝐙"]


def make_game(player_id, game_id, **overrides) -> dict:
    defaults = {
        "season_year": "2024-25",
        "game_date": "2024-11-03",
        "team_abbreviation": "AAA",
        "wl": "W",
    }
    box_score = dict.fromkeys(BOX_SCORE_STATS, 2.0) | {
        "min": 30.0,
        "pulled_at": datetime(2024, 11, 4),
    }
    return (
        {"player_id": player_id, "game_id": game_id} | defaults | box_score | overrides
    )


def _make_games() -> list[dict]:
    dates = [
        "2025-02-30",
        "2025-1-5",
        "2025-01-05 10:00:00",
        "2025-01-05T24:00:00",
        "2025-01-05\n",
        "0000-01-01",
        None,
    ]
    return [
        *(
            make_game(1, f"002240000{i}", game_date=date, team_abbreviation=f"T{i}")
            for i, date in enumerate(dates)
        ),
        *(
            make_game(2, f"2240010{i}", season_year=label)
            for i, label in enumerate(["", "5", "25", "2024-2x", "24-٢٥"])
        ),
        make_game(3, "22400200", min=nan),
        make_game(3, "22400201", min=10.0, fta=0.0, fga=0.0, fg3a=nan),
        make_game(3, "10224002020", min=9.99, team_abbreviation="", wl=None),
        make_game(4, "42400300", pts=None),
        make_game(5, "", team_abbreviation=None),
        make_game(6, "22400400"),
        make_game(6, "22400400", min=4.0, pulled_at=datetime(2026, 2, 1)),
        make_game(7, "22400500"),
        make_game(7, "22400500", season_year="2023-24", pulled_at=datetime(2026, 1, 1)),
        *[make_game(8, "22400600", team_abbreviation="OPEN")] * 4000,
    ]


def _make_base_ratings() -> list[dict]:
    return [
        *(
            {"player_id": player_id, "season": 2025, "age": 21.0, "dpm": player_id / 4}
            for player_id in range(1, 9)
        ),
        *({"player_id": 1, "season": 2025, "dpm": float(i)} for i in range(100)),
        {"player_id": 2, "season": 1990, "dpm": nan, "team_name": " Old Club "},
        {"player_id": 2, "season": 2031, "dpm": 3.0},
        {"player_id": None, "season": 2025, "dpm": 9.0},
    ]


def _make_download_lines() -> list[dict]:
    files = {
        "2026-05-01/x/impact data (3).csv": [
            "",
            "\ufeffseason,impact,player_id,impact\r",
            "2025, 1.5e0 ,1.0,9",
            '2025,"-.5",2',
            "2025,Infinity,3",
            "2025,1d,4",
            "2025,1e999,5",
            "2025,1,6.5",
            "99999999999,1,7",
            '2025,1"",8',
            "2025,7,1",
            "2025,1,9,1,1",
            '2025,"1',
        ],
        "2026-05-01/(9)/impact data.csv": ["season,player_id,impact", "2025,1,8"],
        "2026-05-01/x/Impact data (4).csv": ["season,player_id,impact", "2025,1,8"],
        "2026-05-01/x/impact data (a) (5).csv": ['"season,player_id', "2025,1"],
        "2026-05-01/x/season stats.csv": ["", "\r"],
        "2026-05-01/x/gameXlogs.csv": ["PLAYER_ID,SEASON_YEAR,GAME_ID", "1,2024-25,1"],
        "2026-05-01/x/game_logs.csv": [
            "GAME_ID,PLAYER_ID,SEASON_YEAR,MIN,PTS",
            "22400600,8,2025-26,20,10",
            "7,8",
        ],
        "2026-05-01/x/base_ratings.csv": [
            "player_id,season,player_name,source,dpm,dpm,,notes",
            '1,2025," A ""B"", C ",web,1,2,3,"' + 'long, ""note"" ' * 5000 + '"',
            '8,2026,"",,0.5',
            " ",
        ],
    }
    return [
        {"file_path": path, "line": line}
        for path, lines in files.items()
        for line in lines
    ]


def _make_run() -> dict:
    errors = [(1, 0.5), (None, 3.0), (1, 9.0), (2, nan), (3, None), (4, 0.0)]
    cv_metrics = [{"horizon": horizon, "cv_mae": mae} for horizon, mae in errors]
    return {
        "built_at": datetime(2030, 1, 1),
        "current_season": 2024,
        "cv_mae": cv_metrics,
        "cv_mae_actual": [],
    }


def _forecasts(run_id: int) -> list[dict]:
    values = [
        (0.0, 0.125),
        (0.0, -0.0),
        (0.001, 0.0),
        (1.0, -2.0),
        (1.0, -2.01),
        (nan, 1.0),
        (1.0, nan),
        (1.0, 1.0),
    ]
    return [
        {
            "run_id": run_id,
            "player_id": i % 7,
            "season": 2024,
            "player_name": name,
            "team": name,
            "age": nan,
        }
        | {
            "impact_now": current,
            "pred_impact_1y": predicted,
            "pred_impact_3y": predicted,
            "pred_impact_5y": predicted,
        }
        | {"pred_actual_1y": predicted}
        for i, name in enumerate(EDGE_CASE_NAMES)
        for current, predicted in values[i % 8 :] + values[: i % 8]
    ]


def _make_edge_case_rows(run_id: int) -> dict[str, list[dict]]:
    name_lists = [
        None,
        [],
        [None, "", "", "unknown", "ÉLAN"],
        EDGE_CASE_NAMES[::-1],
        ["ÉLAN", "élan"],
    ]
    return {
        "game_logs": _make_games(),
        "base_ratings": _make_base_ratings(),
        "draft_picks": [
            *(
                {"player_id": 1, "draft_year": year, "round_number": 1}
                for year in ["2022", "2023.0", None, " 2024"]
            ),
            *(
                {"player_id": 2, "player_name": name, "team_city": name}
                for name in EDGE_CASE_NAMES
            ),
        ],
        "impact_exports": [
            {
                "file_name": name,
                "season": season,
                "player_id": player_id,
                "impact": value,
            }
            for name, value in [
                ("impact data (x).csv", 9.0),
                ("impact data (02) (1).csv", 1.0),
            ]
            for player_id, season in [(1, 2025), (1, 2028), (2, 2027)]
        ],
        "actual_exports": [
            {
                "file_name": "season stats.csv",
                "season": 2025,
                "seasontype": season_type,
                "player_id": 1,
                "tot": value,
            }
            for season_type, value in [(4, 9.0), (None, 8.0), (2, nan), (2, 1.0)]
        ],
        "download_lines": _make_download_lines(),
        "stored_runs": [_make_run()],
        "stored_forecasts": _forecasts(run_id),
        "stored_trees": [
            {"target": "other/one", "horizon": 9, "tree_no": tree, "node_no": node}
            | {"feature": feature, "node_value": node / 8, "missing_left": tree == 3}
            for tree in (3, 70)
            for node, feature in [
                (1, "AGE"),
                (2, None),
                (3, "dpm"),
                (6, None),
                (7, None),
            ]
        ],
        "compare_requests": [
            {"run_id": run_id, "target": "impact", "player_names": names}
            for names in name_lists
        ],
    }


def write_shuffled_files(table: pa.Table, out_dir: Path, parts: int, seed: int) -> None:
    """Write a table's rows in random order, split across ``parts`` Parquet files."""
    out_dir.mkdir(parents=True)
    permutation = np.random.default_rng(seed).permutation(table.num_rows)
    for part_index, row_indices in enumerate(np.array_split(permutation, parts)):
        pq.write_table(table.take(row_indices), out_dir / f"part-{part_index}.parquet")


def write_dirty_league(source_dir: Path, out_dir: Path, seed: int) -> None:
    """Copy a dataset and add the edge-case rows. ``seed`` only affects row and column order and the file count."""
    first_id = 10**9
    for name, rows in _make_edge_case_rows(run_id=first_id).items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows_with_ids = [
            {table.column_names[0]: first_id + i} | row for i, row in enumerate(rows)
        ]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(rows_with_ids, table.schema)]
        )
        column_order = (
            np.random.default_rng(seed).permutation(table.num_columns).tolist()
        )
        write_shuffled_files(
            table.select(column_order),
            out_dir / f"{name}.parquet",
            parts=2 + seed,
            seed=seed,
        )


def write_empty_league(source_dir: Path, out_dir: Path, keep: tuple[str, ...]) -> None:
    """Copy a dataset, truncating every table not listed in ``keep``."""
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            table if name in keep else table.slice(0, 0), out_dir / f"{name}.parquet"
        )


def write_league(
    source_dir: Path, out_dir: Path, tables: dict[str, list[dict]]
) -> None:
    """Write tables containing only the given rows, with sequential IDs and the schemas from ``source_dir``."""
    for name, rows in tables.items():
        rows_with_ids = [
            row | {"row_id": i, "line_id": i} for i, row in enumerate(rows)
        ]
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows_with_ids, schema), out_dir / f"{name}.parquet"
        )
