"""Test helpers for measuring Spark shuffle writes and disk usage."""

import os
import time
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written by all stages while ``action`` runs."""

    def run_marker_stage() -> int:
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .sum()
        )

    def get_shuffle_write_bytes(stage_id: int) -> int:
        try:
            return (
                jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            )
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise
            return 0

    start_stage_id = run_marker_stage()
    action()
    stage_ids = range(start_stage_id + 1, run_marker_stage())
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    # In a long session, the status store evicts skipped stages (which wrote nothing) but retains the last 900 that ran.
    assert len(stage_ids) < 900
    return sum(map(get_shuffle_write_bytes, stage_ids))


def measure_remaining_shuffle_files(
    spark: SparkSession, action: Callable[[], object]
) -> dict[str, int]:
    """Return the size of each shuffle file that ``action`` leaves on disk while its result is still referenced."""

    def list_shuffle_files() -> set[str]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        entries = (entry for folder in local_dirs for entry in os.walk(folder))
        return {
            f"{folder}/{name}"
            for folder, _, names in entries
            for name in names
            if name.startswith("shuffle_")
        }

    existing_files = list_shuffle_files()
    _result = action()
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 3
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    return {
        path: spark._jvm.java.io.File(path).length()
        for path in list_shuffle_files() - existing_files
    }
