"""Readers for the corpus tables in a data directory.

| Table | Columns |
|---|---|
| ``documents`` | ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` |
| ``pages`` | ``page_id``, ``url``, ``html`` |
| ``benchmark`` | ``item_id``, ``text`` |
| ``labels`` | ``doc_id``, ``toxic`` |
| ``conversations`` | ``conv_id``, ``turn``, ``role``, ``text`` |
| ``embeddings`` | ``vec_id``, ``embedding``, ``label`` |
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

_TEXT_TABLES = ("documents", "pages")


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to the cluster's default parallelism only if the input has fewer partitions than that."""
    min_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min_partitions)
        if rows.rdd.getNumPartitions() < min_partitions
        else rows
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return ensure_min_partitions(df) if name in _TEXT_TABLES else df


def read_reference_sql(name: str) -> str:
    """Read a packaged ``.sql`` file containing a straightforward reference query over the corpus tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
