"""Schemas and readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fadeaway.config import HORIZONS, TARGETS, forecast_name
from fadeaway.sources.versions import VersionedFolder
from fadeaway.workspace import Folder

BOX_SCORE_STATS = (
    "min",
    "pts",
    "ast",
    "oreb",
    "dreb",
    "stl",
    "blk",
    "tov",
    "fga",
    "fg3a",
    "fta",
    "ftm",
    "fg3m",
)

GAME_COLUMNS = {
    "player_id": "bigint",
    "season_year": "string",
    "game_id": "string",
    "game_date": "string",
    "team_abbreviation": "string",
    "wl": "string",
    **dict.fromkeys(BOX_SCORE_STATS, "double"),
}
BASE_RATING_COLUMNS = {
    "player_id": "bigint",
    "season": "int",
    "player_name": "string",
    "team_name": "string",
    **dict.fromkeys(("age", "dpm", "o_dpm", "d_dpm"), "double"),
    "notes": "string",
}
DRAFT_COLUMNS = {
    "player_id": "bigint",
    "player_name": "string",
    "draft_year": "string",
    **dict.fromkeys(("round_number", "round_pick", "overall_pick"), "int"),
    "team_city": "string",
}
IMPACT_METRICS = ("o_impact", "d_impact", "impact", "p_usg")
IMPACT_COLUMNS = {
    "player_id": "bigint",
    "season": "int",
    **dict.fromkeys(IMPACT_METRICS, "double"),
}
ACTUAL_COLUMNS = {
    "player_id": "bigint",
    "season": "int",
    "seasontype": "int",
    **dict.fromkeys(("off", "def", "tot"), "double"),
}

# Hyperparameters recorded in a run's metadata.
RECORDED_SETTINGS = {
    "n_estimators": "int",
    "learning_rate": "double",
    "max_depth": "int",
    "subsample": "double",
    "colsample_bytree": "double",
    "random_state": "int",
}
# Metadata column that stores each target's backtest errors.
ERROR_REPORT_COLUMNS = {"impact": "cv_mae", "actual": "cv_mae_actual"}


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


RUN_COLUMNS = {
    "run_id": "bigint",
    "built_at": "timestamp_ntz",
    "current_season": "int",
    "features": "array<string>",
    "horizons": "array<int>",
    "default_params": f"struct<{to_ddl(RECORDED_SETTINGS)}>",
    **dict.fromkeys(
        ERROR_REPORT_COLUMNS.values(),
        "array<struct<horizon int, train_mae double, cv_mae double, gap double>>",
    ),
}
FORECAST_COLUMNS = {
    "player_id": "bigint",
    "season": "int",
    "player_name": "string",
    "team": "string",
    **dict.fromkeys(("age", "impact_now", "actual_now"), "double"),
    **{
        forecast_name(target, horizon): "double"
        for target in TARGETS
        for horizon in HORIZONS
    },
}
NODE_COLUMNS = {
    "target": "string",
    **dict.fromkeys(("horizon", "tree_no", "node_no"), "int"),
    "feature": "string",
    "node_value": "double",
    "missing_left": "boolean",
}

TABLE_COLUMNS = {
    "game_logs": {**GAME_COLUMNS, "pulled_at": "timestamp_ntz"},
    "base_ratings": {"row_id": "bigint", **BASE_RATING_COLUMNS},
    "draft_picks": {"row_id": "bigint", **DRAFT_COLUMNS},
    "impact_exports": {"row_id": "bigint", "file_name": "string", **IMPACT_COLUMNS},
    "actual_exports": {"row_id": "bigint", "file_name": "string", **ACTUAL_COLUMNS},
    "download_lines": {"line_id": "bigint", "file_path": "string", "line": "string"},
    "stored_runs": RUN_COLUMNS,
    "stored_forecasts": {"row_id": "bigint", "run_id": "bigint", **FORECAST_COLUMNS},
    "stored_trees": NODE_COLUMNS,
    "compare_requests": {
        "request_id": "bigint",
        "run_id": "bigint",
        "target": "string",
        "player_names": "array<string>",
    },
}
SCHEMAS = {name: to_ddl(columns) for name, columns in TABLE_COLUMNS.items()}
RAW_INPUT_TABLES = (
    "game_logs",
    "base_ratings",
    "draft_picks",
    "impact_exports",
    "actual_exports",
)


def get_imports_folder(spark: SparkSession, data_dir: str) -> VersionedFolder:
    """Return the versioned folder that stores tables imported from CSV files."""
    return VersionedFolder(spark, f"{data_dir}/imported")


def _locate_table(spark: SparkSession, data_dir: str, name: str) -> Folder:
    table_folder = Folder(spark, f"{data_dir}/{name}.parquet")
    latest_import = (
        None if table_folder.exists() else get_imports_folder(spark, data_dir).current()
    )
    return latest_import.child(f"{name}.parquet") if latest_import else table_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder), falling back to that table in the latest import.

    For base ratings, columns beyond the declared schema are preserved.
    """
    path = _locate_table(spark, data_dir, name).path
    if name != "base_ratings":
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    inferred_schema = spark.read.parquet(path, mergeSchema=True).schema
    extra_fields = [
        field
        for field in inferred_schema
        if field.name.lower() not in TABLE_COLUMNS[name]
    ]
    return spark.read.schema(
        StructType([*StructType.fromDDL(SCHEMAS[name]), *extra_fields])
    ).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema. The optimizer detects it is empty and prunes joins to it."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table does not exist."""
    if _locate_table(spark, data_dir, name).exists():
        return read_table(spark, data_dir, name)
    return empty_table(spark, name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming source path must be a directory or a glob. The braces make it a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
