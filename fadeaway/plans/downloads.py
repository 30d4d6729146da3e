"""Ingest downloaded files and upsert them into the input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fadeaway.config import KEYS, RULES, Rules
from fadeaway.functions.text import file_name
from fadeaway.operators.columns import derive_columns
from fadeaway.operators.joins import upsert_small_batch, upsert
from fadeaway.operators.keys import last_per_key
from fadeaway.plans import games, ratings
from fadeaway.plans.extra_columns import resolve_name_collisions
from fadeaway.plans.inputs import Inputs
from fadeaway.sources import downloads, tables
from fadeaway.sources.downloads import FileKind
from fadeaway.sources.records import join_quoted_lines
from fadeaway.sources.versions import CopyOnWriteTable, SnapshotTable
from fadeaway.workspace import materialize, resolve_output_folder

REJECT_COLUMNS = ["file_path", "line_id", "line", "reason"]

_MAX_EXTRA_COLUMNS = 1000


@dataclass(frozen=True)
class Feed:
    """Ingestion settings for a raw input: its file ``kind``, upsert ``keys`` and SQL row filter (``counted``)."""

    kind: FileKind
    keys: Sequence[str]
    counted: str = "true"

    def files(self, rules: Rules) -> str:
        """Return a SQL predicate on ``kind`` and ``file_number`` that selects this feed's files."""
        return f"kind = '{self.kind.name}' AND file_number >= {_get_min_file_number(self.kind, rules)}"

    def winning_lines(self, valid_df: DataFrame) -> DataFrame:
        return get_latest_lines(valid_df.filter(self.counted), self.keys)


FEEDS = {
    "game_logs": Feed(downloads.GAME_LOG_FILES, games.GAME_KEYS),
    "base_ratings": Feed(downloads.BASE_RATING_FILES, KEYS),
    "draft_picks": Feed(downloads.DRAFT_FILES, ["player_id", "draft_year"]),
    "impact_exports": Feed(downloads.IMPACT_FILES, KEYS),
    "actual_exports": Feed(
        downloads.ACTUAL_FILES, [*KEYS, "seasontype"], ratings.REGULAR_SEASON
    ),
}


def _get_min_file_number(kind: FileKind, rules: Rules) -> int:
    return rules.min_file_number if kind is downloads.IMPACT_FILES else 0


def assemble_records(
    lines: DataFrame, rules: Rules, files_df: DataFrame | None = None
) -> DataFrame:
    """Number the lines, optionally restricted to ``files_df``, and join multiline records if the rules allow them."""
    numbered_df = downloads.add_line_ids(lines, files_df)
    return (
        materialize(join_quoted_lines(numbered_df))
        if rules.quoted_line_breaks
        else numbered_df
    )


def load_lines(lines: DataFrame, kind: FileKind, rejects_dir: str) -> DataFrame:
    """Parse files of one kind and return the valid, typed rows. Write rejects and their reasons to ``rejects_dir``."""
    parsed_df = materialize(
        derive_columns(
            downloads.parse_files(lines, kind),
            {"line": "if(reason IS NULL, NULL, line)"},
        )
    )
    SnapshotTable(lines.sparkSession, rejects_dir).write(
        parsed_df.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)
    )
    return parsed_df.filter("reason IS NULL").drop("line", "reason")


def get_latest_lines(valid_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate, keeping each key's first line from its latest download. Date-prefixed paths sort chronologically."""
    return last_per_key(valid_df, keys, ["file_path", "~line_id"])


def extra_field_names(valid_df: DataFrame) -> list[str]:
    """Return the names of undeclared columns that have a value in at least one line."""
    name_rows = (
        valid_df.select(F.explode("extra_fields.name"))
        .distinct()
        .limit(_MAX_EXTRA_COLUMNS + 1)
        .collect()
    )
    if len(name_rows) > _MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The downloads have more than {_MAX_EXTRA_COLUMNS} undeclared columns."
        )
    return sorted(name for (name,) in name_rows if name)


def to_raw_rows(
    lines: DataFrame,
    table: str,
    extra_names: Sequence[str] = (),
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert parsed lines to the raw ``table`` schema, plus ``keep_columns`` and string columns for ``extra_names``.

    Game rows take ``pulled_at`` from the date prefix of their path. Other rows get negative IDs, which cannot
    collide with those of exported rows.
    """

    def get_extra_field(name: str) -> Column:
        return F.get(F.filter("extra_fields", lambda field: field["name"] == name), 0)[
            "value"
        ]

    metadata_columns = {
        "row_id": F.expr(f"~(xxhash64(file_path, line_id) & {2**63 - 1})"),
        "file_name": file_name("file_path"),
        "pulled_at": F.expr(
            "coalesce(try_cast(left(file_path, 10) AS TIMESTAMP_NTZ), TIMESTAMP_NTZ '1970')"
        ),
        "extras": F.expr(downloads.EXTRA_FIELDS_EXPR),
    }
    columns = [*tables.TABLE_COLUMNS[table], *keep_columns]
    extras = (
        get_extra_field(name).alias(alias)
        for name, alias in resolve_name_collisions(extra_names, columns).items()
    )
    return lines.withColumns(metadata_columns).select(*columns, *extras)


def upsert_raw_input(stored: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Upsert ``changes``, replacing all stored rows with the same key. For game logs, prefilter only affected eras."""
    if table != "game_logs":
        return upsert(stored, changes, FEEDS[table].keys)
    is_affected = games.game_era().isin(
        [era for (era,) in changes.select(games.game_era()).distinct().collect()]
    )
    return stored.filter(~is_affected).union(
        upsert_small_batch(stored.filter(is_affected), changes, FEEDS[table].keys)
    )


def _merge_latest_records(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep the row with the latest ``file_path`` per key. A re-downloaded file takes precedence over its stored rows."""
    unioned_df = derive_columns(stored, {"_incoming": "false"}).unionByName(
        derive_columns(changes, {"_incoming": "true"})
    )
    return last_per_key(unioned_df, KEYS, ["file_path", "_incoming"]).drop("_incoming")


class Downloads:
    """Loads downloaded ``lines`` by file kind. Rejected lines are written to ``<out_dir>/rejected/<kind>``."""

    def __init__(self, lines: DataFrame, out_dir: str, rules: Rules = RULES):
        self._lines = lines
        self._out_dir = out_dir
        self._rules = rules

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        rules: Rules = RULES,
    ) -> "Downloads":
        return cls(
            downloads.read_downloads(spark, data_dir),
            resolve_output_folder(spark, out_dir, "downloads"),
            rules,
        )

    def _files(self, kind: FileKind) -> DataFrame:
        return downloads.filter_files(
            self._lines, kind, _get_min_file_number(kind, self._rules)
        )

    def require_impact(self) -> None:
        """Raise if there is no fresh impact file. Merges do not need one, since they have the stored ratings."""
        ratings.require_impact_files(self._files(downloads.IMPACT_FILES), self._rules)

    def load(self, kind: FileKind) -> DataFrame:
        """Return all valid lines for a file kind, skipping stale impact files."""
        return load_lines(
            assemble_records(self._files(kind), self._rules),
            kind,
            f"{self._out_dir}/rejected/{kind.name}",
        )

    def impact(self) -> DataFrame:
        """Return the latest impact rating per player and season."""
        return get_latest_lines(self.load(downloads.IMPACT_FILES), KEYS)

    def actual(self) -> DataFrame:
        """Return the latest regular-season actual rating per player and season."""
        return get_latest_lines(
            self.load(downloads.ACTUAL_FILES).filter(ratings.REGULAR_SEASON), KEYS
        )

    def table_rows(self, table: str) -> DataFrame:
        """Return the latest downloaded line per key, in the schema of the raw input ``table``."""
        valid_df = self.load(FEEDS[table].kind)
        extra_names = extra_field_names(valid_df) if table == "base_ratings" else ()
        return to_raw_rows(FEEDS[table].winning_lines(valid_df), table, extra_names)

    def merged(self, inputs: Inputs, table: str) -> DataFrame:
        """Return the raw input ``table`` with downloaded rows upserted, replacing all stored rows with the same key."""
        return upsert_raw_input(inputs.read(table), self.table_rows(table), table)


class ImpactStore:
    """The stored impact ratings: one row per player and season, with the ``file_path`` of its download, if any."""

    _SCHEMA = tables.to_ddl({**tables.IMPACT_COLUMNS, "file_path": "string"})

    def __init__(self, spark: SparkSession, path: str):
        self.table = CopyOnWriteTable(
            spark, path, StructType.fromDDL(self._SCHEMA), F.col("season")
        )

    def start_with(self, inputs: Inputs) -> None:
        """Initialize the store with the exported ratings. Does nothing if the store already exists."""
        if self.table.current() is None:
            self.table.replace_parts(
                inputs.impact.selectExpr(
                    *tables.IMPACT_COLUMNS, "string(NULL) AS file_path"
                )
            )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert downloaded ratings, except where a newer download has already been merged."""
        self.table.merge(
            updates_df.select(*tables.IMPACT_COLUMNS, "file_path"),
            _merge_latest_records,
        )

    def read(self) -> DataFrame:
        return self.table.read()


def classify_merge_actions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the ``action`` per player and season that merging ``updates_df`` into ``existing_df`` would take."""
    metrics_expr = f"struct({', '.join(tables.IMPACT_METRICS)})"
    old_df = existing_df.selectExpr(*KEYS, f"{metrics_expr} AS old")
    new_df = updates_df.selectExpr(*KEYS, f"{metrics_expr} AS new")
    action_expr = """
        CASE
            WHEN old IS NULL THEN 'inserted'
            WHEN new IS NULL THEN 'kept'
            WHEN old = new THEN 'unchanged'
            ELSE 'updated'
        END"""
    return old_df.join(new_df, KEYS, "full").selectExpr(
        *KEYS, f"{action_expr} AS action"
    )
