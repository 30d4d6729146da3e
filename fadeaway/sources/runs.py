"""Storage for published runs, which builds write and reports read.

A published run contains ``forecasts`` (Parquet, partitioned by season), ``metadata`` (one JSON object), a folder per
model family (Parquet, one row per tree node, partitioned by target) and ``manifest.json``. The manifest records the
forecast schema, the model families and the run's sources, so readers can discover additional columns and families.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fadeaway.sources.tables import NODE_COLUMNS, SCHEMAS, read_table
from fadeaway.sources.versions import VersionedFolder
from fadeaway.workspace import Folder

_MANIFEST = "manifest.json"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_metadata(metadata: DataFrame, folder: Folder) -> None:
    metadata.coalesce(1).write.options(**_JSON_OPTIONS).json(f"{folder.path}/metadata")


def read_metadata(folder: Folder) -> DataFrame:
    """Read the single metadata row. Features, horizons and default settings are null in older records."""
    reader = folder.spark.read.schema(SCHEMAS["stored_runs"]).options(
        **_JSON_OPTIONS, mode="FAILFAST"
    )
    return reader.json(f"{folder.path}/metadata")


@dataclass(frozen=True)
class ModelFamily:
    """Models stored in ``folder`` whose mean or quantile predictions populate ``<prefix>_<target>_<horizon>y``."""

    prefix: str
    folder: str
    quantile: float | None = None


MEAN_MODELS = ModelFamily("pred", "models")


def write_tree_nodes(
    nodes: DataFrame, folder: Folder, family: ModelFamily = MEAN_MODELS
) -> None:
    nodes.select(*NODE_COLUMNS).write.parquet(
        f"{folder.path}/{family.folder}", partitionBy="target"
    )


def read_tree_nodes(folder: Folder, family: ModelFamily = MEAN_MODELS) -> DataFrame:
    return folder.spark.read.schema(SCHEMAS["stored_trees"]).parquet(
        f"{folder.path}/{family.folder}"
    )


@dataclass(frozen=True)
class PublishedRun:
    """The outputs of one build. Forecasts are read with ``schema``, and columns missing from the files are null."""

    folder: Folder
    schema: StructType | str = SCHEMAS["stored_forecasts"]
    families: tuple[ModelFamily, ...] = (MEAN_MODELS,)
    sources: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def at(cls, folder: Folder) -> "PublishedRun":
        """Load a run from a version folder. Without a manifest, assume the default schema and mean models."""
        if not folder.child(_MANIFEST).exists():
            return cls(folder)
        manifest = json.loads(folder.read_text(_MANIFEST))
        families = tuple(ModelFamily(**family) for family in manifest["families"])
        return cls(
            folder,
            StructType.fromJson(manifest["schema"]),
            families,
            manifest["sources"],
        )

    def forecasts(self) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            f"{self.folder.path}/forecasts"
        )

    def current_forecasts(self) -> DataFrame:
        """Read the forecasts for the run's current season, pruning all other season partitions."""
        return self.forecasts().filter(
            F.col("season") == F.lit(self.metadata().first().current_season)
        )

    def metadata(self) -> DataFrame:
        return read_metadata(self.folder)

    def tree_nodes(self, prefix: str = MEAN_MODELS.prefix) -> DataFrame:
        """Read the tree nodes of the final models in the family with the given column prefix."""
        for family in self.families:
            if family.prefix == prefix:
                return read_tree_nodes(self.folder, family)
        raise FileNotFoundError(
            f"The run at {self.folder.path} has no {prefix} models."
        )


def publish_run(
    location: VersionedFolder,
    forecasts: DataFrame,
    metadata: DataFrame,
    models: Mapping[ModelFamily, DataFrame] | None = None,
    sources: Mapping[str, object] | None = None,
) -> PublishedRun:
    """Atomically replace the run at ``location``. Readers never see a mix of old and new outputs."""
    sorted_forecasts = forecasts.hint("rebalance", "season").sortWithinPartitions(
        "season", "player_id"
    )
    models = models or {}
    manifest = {
        "sources": sources or {},
        "families": list(map(asdict, models)),
        "schema": forecasts.schema.jsonValue(),
    }
    with location.replace() as version:
        sorted_forecasts.write.parquet(
            f"{version.path}/forecasts", partitionBy="season"
        )
        write_metadata(metadata, version)
        for family, nodes in models.items():
            write_tree_nodes(nodes, version, family)
        version.write_text(_MANIFEST, json.dumps(manifest, indent=2))
    return PublishedRun.at(version)


def open_run(spark: SparkSession, path: str) -> PublishedRun:
    """Open the latest run published to ``path``."""
    version = VersionedFolder(spark, path).current()
    if version is None or not any(
        name.startswith("season=") for name in version.child("forecasts").names()
    ):
        raise FileNotFoundError(
            f"No forecasts have been published to {path}. Run full_rebuild first."
        )
    return PublishedRun.at(version)


def read_saved_nodes(
    spark: SparkSession, data_dir: str, run_dir: str | None
) -> DataFrame:
    """Read the mean models from the run at ``run_dir`` if given, otherwise from ``stored_trees`` in ``data_dir``."""
    return (
        read_table(spark, data_dir, "stored_trees")
        if run_dir is None
        else open_run(spark, run_dir).tree_nodes()
    )


def _to_stored_forecasts(run_id: int, run: PublishedRun) -> DataFrame:
    """Convert a run to the ``stored_forecasts`` schema. ``row_id`` defaults to ``player_id``, unique per season."""
    forecasts = replace(run, schema=SCHEMAS["stored_forecasts"]).forecasts()
    return forecasts.withColumns(
        {
            "run_id": F.lit(run_id).cast("bigint"),
            "row_id": F.coalesce("row_id", "player_id"),
        }
    )


def read_runs(
    spark: SparkSession, folder: str, history: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the metadata and forecasts of the runs in ``folder``.

    Use the ``stored_runs`` and ``stored_forecasts`` tables if present. Otherwise, read the latest published run or,
    if ``history`` is set, the latest revision of every retained run.
    """
    if Folder(spark, f"{folder}/stored_runs.parquet").exists():
        return read_table(spark, folder, "stored_runs"), read_table(
            spark, folder, "stored_forecasts"
        )
    retained_runs = (
        [
            PublishedRun.at(version)
            for version in VersionedFolder(spark, folder).history()
        ]
        if history
        else []
    )
    runs_by_id = {
        run.metadata().first().run_id: run
        for run in reversed(retained_runs or [open_run(spark, folder)])
    }
    metadata = reduce(
        DataFrame.unionByName, (run.metadata() for run in runs_by_id.values())
    )
    return metadata, reduce(
        DataFrame.unionByName,
        map(_to_stored_forecasts, runs_by_id, runs_by_id.values()),
    )
