"""Shared storage for intermediate results, plus file system operations that Spark has no API for.

All temporary data is written under ``spark.checkpoint.dir``, which is accessible to every executor, so jobs can
recover from executor loss.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def depth(self) -> int:
        """Return the folder's depth relative to the file system root."""
        return self._files.makeQualified(self._location).depth()

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._files.createNewFile(self.child(name)._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder. Fails if the file already exists."""
        with closing(self._files.create(self.child(name)._location, False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self.child(name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()


class OwnedFolder(Folder):
    """A folder created by this instance. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{self.path} already exists.")
        self._files.mkdirs(self._location)

    def discard(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)


class ScratchFolder(OwnedFolder):
    """A uniquely named temporary folder in shared storage, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        super().__init__(
            spark, f"{parent or get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
        )
        self._files.deleteOnExit(self._location)

    def hold(self, rows: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
        """Write ``rows`` here as Parquet with optional writer ``options``, and return a DataFrame over the files."""
        path = f"{self.path}/rows"
        rows.write.options(**(options or {})).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary folder on the default file system
    that is deleted on application exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = ScratchFolder(
            spark, "fadeaway", spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        ).path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return a job's output path: ``out_dir`` if given, otherwise a new scratch folder."""
    return ScratchFolder(spark, label).path if out_dir is None else str(out_dir)


def cleanup_shuffle_files(executed_df: DataFrame) -> None:
    """Delete a completed query's shuffle files without waiting for driver garbage collection."""
    plan = executed_df._jdf.queryExecution().executedPlan()
    cleaner = executed_df.sparkSession._jsc.sc().cleaner()
    # Only adaptive plans track their own shuffles separately from the upstream shuffles of their inputs.
    if plan.nodeName() == "AdaptiveSparkPlan" and cleaner.isDefined():
        for shuffle_id in plan.context().shuffleIds():
            cleaner.get().doCleanupShuffle(shuffle_id, False)


@contextmanager
def briefly() -> Iterator[None]:
    """Release everything materialized inside the ``with`` block on exit."""
    with ExitStack() as stack:
        stack.callback(_cleanup.reset, _cleanup.set(stack))
        yield


def _register_cleanup(callback: Callable[[], None]) -> None:
    if (stack := _cleanup.get()) is not None:
        stack.callback(callback)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage for reuse by downstream steps, and clean up the shuffle files."""
    get_checkpoint_root(rows.sparkSession)
    # The caller may still execute ``rows``, so the shuffles being cleaned up must belong to a separate query.
    query_df = rows.select("*")
    checkpointed_df = query_df.checkpoint()
    cleanup_shuffle_files(query_df)
    _register_cleanup(lambda: release(checkpointed_df))
    return checkpointed_df


def materialize_to_parquet(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of ``build_fn`` as Parquet, for results that benefit from column pruning.

    Only the final output stays on disk. Intermediate results materialized by ``build_fn`` are released.
    """
    folder = ScratchFolder(spark, "columns")
    _register_cleanup(folder.discard)
    with briefly():
        # Checkpoint first, because a direct write would leave shuffle files behind.
        return folder.hold(
            ensure_min_partitions(materialize(build_fn())), {"compression": "zstd"}
        )


def ensure_min_partitions(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition a `materialize` result, by ``keys`` if given, when it has fewer partitions than there are cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *keys)
    )


def release(df: DataFrame) -> None:
    """Unpersist a `materialize` result and delete its checkpoint files. It must not be read afterwards."""
    df.unpersist()
    checkpoint_folder = Folder(
        df.sparkSession, df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    checkpoint_folder._files.delete(checkpoint_folder._location, True)


def materialize_and_measure(
    rows: DataFrame, aggregate: str
) -> tuple[DataFrame, object]:
    """Materialize ``rows`` and evaluate a SQL aggregate in the same pass. Return the DataFrame and the value."""
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(observation, F.expr(f"{aggregate} AS measure"))
    )
    return checkpointed_df, observation.get["measure"]
