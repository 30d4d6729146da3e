"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All stages except the last
preserve the input columns, regardless of their names. Every stage processes texts of any length without truncation
and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeaway.llm.decontamination import find_leaks
from fadeaway.llm.languages import fit_languages
from fadeaway.llm.near_duplicates import drop_near_duplicates
from fadeaway.llm.packing import tokenize_and_chunk, pack_chunks
from fadeaway.llm.queries import END_ID, PACKING_TOKENIZER
from fadeaway.llm.repeats import find_repeats, remove_repeated_bytes
from fadeaway.llm.tables import read_corpus_table
from fadeaway.operators.columns import make_unique_column_name
from fadeaway.workspace import ScratchFolder

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which one learned language is confidently detected in at least half of the text.

    Texts without letters, including null and empty ones, are dropped. Duplicate rows are kept or dropped together.
    If no document has both a ``lang`` label and text to train on, the input is returned unchanged.
    """
    model = fit_languages(docs)
    return (
        docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)
        if model.languages
        else docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates (five-word shingles, 80% similarity), keeping the smallest id in each cluster.

    Only one row is kept among duplicate rows or rows tied on that id. Texts without words, including nulls, are not
    clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 100-byte substrings and drop documents that become blank as a result.

    The occurrence in the document with the smallest id is kept, as are null and empty texts. ``n_chars`` is updated
    if present.
    """
    repeats_col = make_unique_column_name(docs, "repeats")
    deduped_text = remove_repeated_bytes(
        "text", repeats_col, whole_characters=True
    ).cast("string")
    deduped = find_repeats(docs, name=repeats_col).withColumn("text", deduped_text)
    is_unchanged = F.size(repeats_col) == 0
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
    return deduped.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(repeats_col)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    leaks_col = make_unique_column_name(docs, "leaks")
    with_leaks = find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), name=leaks_col
    )
    return with_leaks.filter(F.size(leaks_col) == 0).drop(leaks_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in packed 2,048-token sequences.

    A null or empty text yields only the end token. Duplicate rows are each packed, and length ties are broken by id.
    """
    return pack_chunks(tokenize_and_chunk(docs, PACKING_TOKENIZER, END_ID))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, name)
        docs = folder.hold(stage(spark, docs, sf_dir))
        if previous_folder is not None:
            previous_folder.discard()
        previous_folder = folder
    return docs
