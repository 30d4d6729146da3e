"""Corpus jobs. Each applies one operator, with its standard settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeaway.llm.chat import CHATML, ChatTemplate, format_conversations
from fadeaway.llm.decontamination import find_leaks
from fadeaway.llm.frames import join_to_documents
from fadeaway.llm.hard_negatives import mine_hard_negatives
from fadeaway.llm.html_text import main_text
from fadeaway.llm.languages import fit_languages
from fadeaway.llm.line_frequency import remove_frequent_lines
from fadeaway.llm.lm_scoring import DEFAULT_DEPTH, choose_depth, score_documents
from fadeaway.llm.near_duplicates import group_near_duplicates
from fadeaway.llm.packing import tokenize_and_chunk, pack_chunks
from fadeaway.llm.periodic_runs import find_runs
from fadeaway.llm.repeats import find_repeats, remove_repeated_bytes
from fadeaway.llm.shingle_sets import SimilarityConfig
from fadeaway.llm.tables import read_corpus_table
from fadeaway.llm.text_statistics import text_statistics
from fadeaway.llm.token_counts import count_tokens
from fadeaway.llm.toxicity import fit_toxicity

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether a document is in ``fold`` out of ``folds`` deterministic folds. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, returning the number of leaked items and the closest match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "coalesce(get(leaks, 0).similarity, 0) AS similarity",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context window of ``limit`` tokens."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the quality filters: not too short, repetitive, or mostly their host's boilerplate."""
    with_stats = read_corpus_table(spark, data_dir, "documents").withColumn(
        "counts", text_statistics("text")
    )
    base_failed = F.expr(
        "counts.n_words < 50 OR 100 * counts.n_repeat_words > 50 * counts.n_words"
    )
    return remove_frequent_lines(with_stats).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("depleted")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles, and flag the one to keep in each cluster."""
    clustered = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4),
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, END_ID
    )
    columns = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pack_chunks(chunks, carry=lambda df: df.select(*columns))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on the labels with one fifth of documents held out.

    A document with conflicting labels is treated as toxic during training.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(0, 5).alias("held_out")
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    model = fit_toxicity(
        join_to_documents(
            docs.filter("NOT held_out"), labels, {"doc_id": F.col("doc_id")}
        )
    )
    scored = docs.select("doc_id", "held_out", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier 100-byte substrings, and hash the remaining bytes."""
    with_repeats = find_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return with_repeats.select(
        "doc_id",
        F.expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        F.expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
        ),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(
            F.coalesce(remove_repeated_bytes("text", "repeats"), F.lit(b"")), 256
        ).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, depth: int | None = DEFAULT_DEPTH
) -> DataFrame:
    """Compute each document's log probability under a word-count model and a context tree model.

    One seventh of the documents is held out from training. The tree uses ``depth`` bytes of context. If ``depth`` is
    None, it is increased until the score on unseen text stops improving.
    """
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "train", ~_in_fold(2, 7)
    )
    scored = score_documents(
        docs, "train", choose_depth(docs, "train") if depth is None else depth
    )
    return scored.withColumn("train", ~F.col("train")).withColumnRenamed(
        "train", "held_out"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out one quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = fit_languages(docs.filter("NOT held_out"))
    return docs.withColumn("found", model.identify("text")).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.mixture) AS n_languages",
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, template: dict | None = None
) -> DataFrame:
    """Render each conversation as one training text, with the spans on which the loss is computed.

    ``template`` holds the ``source``, ``controls`` and ``variables`` of a chat template; the default is ChatML.
    """
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns, ChatTemplate(**template) if template else CHATML)


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of repeated words, and its text with each run collapsed to a single period."""
    with_runs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", find_runs("text").alias("found")
    )
    return with_runs.selectExpr("doc_id", "found.runs", "found.collapsed AS text")


def training_triples(
    spark: SparkSession, data_dir: str, anchors: str = "true"
) -> DataFrame:
    """Mine positives and hard negatives for the embeddings that match the SQL predicate ``anchors``."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"), F.expr(anchors)
    )
