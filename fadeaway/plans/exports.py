"""Export leaderboards as downloadable CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fadeaway.functions.text import format_signed
from fadeaway.sources.csv_store import csv_reader, csv_writer
from fadeaway.sources.tables import to_ddl
from fadeaway.sources.versions import VersionedFolder
from fadeaway.workspace import materialize

_BOARD_COLUMNS = {"run_id": "bigint", "target": "string", "horizon": "int"}
_FIELDS = {
    "board_rank": "bigint",
    "player_name": "string",
    "team": "string",
    "age": "double",
    "now_value": "double",
    "forecast": "double",
    "change_text": "string",
}
# The CSV header, and the placeholder shown in the Change column for non-qualifying players.
_HEADER = ("Rank", "Player", "Team", "Age", "Impact now", "Proj {horizon}y", "Change")
_NOT_QUALIFYING = "DNQ"


def export_leaderboards(
    leaderboards: DataFrame, path: str, horizons: Sequence[int]
) -> DataFrame:
    """Overwrite the exports at ``path`` and read them back as a DataFrame.

    The output is partitioned as ``horizon=/run_id=/target=``. A large leaderboard is written in parallel as several
    files, each with a header, whose names sort in rank order.
    """
    spark = leaderboards.sparkSession
    sort_keys = ["run_id", "target", "board_rank"]
    formatted = leaderboards.withColumn(
        "change_text", format_signed("change", _NOT_QUALIFYING)
    )
    range_partitioned = materialize(
        formatted.select(*_BOARD_COLUMNS, *_FIELDS).repartitionByRange(*sort_keys)
    )
    with VersionedFolder(spark, path).replace() as version:
        for horizon in horizons:
            headers = {
                name: header.format(horizon=horizon)
                for name, header in zip(_FIELDS, _HEADER)
            }
            horizon_df = (
                range_partitioned.filter(f"horizon = {horizon}")
                .drop("horizon")
                .sortWithinPartitions(*sort_keys)
            )
            writer = csv_writer(horizon_df.withColumnsRenamed(headers)).partitionBy(
                "run_id", "target"
            )
            writer.save(f"{version.path}/horizon={horizon}")
    return (
        csv_reader(spark, to_ddl(_FIELDS | _BOARD_COLUMNS))
        .load(version.path)
        .select(*_BOARD_COLUMNS, *_FIELDS)
    )
