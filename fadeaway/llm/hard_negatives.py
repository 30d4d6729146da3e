"""Hard negative mining of (anchor, positive, negative) triplets for training an embedding model.

A negative that scores above its positive is probably mislabelled, and one far below gives no training signal, so
negatives are selected from a score window below the positive. Scores are exact inner products of quantised vectors,
and every anchor is compared with every row, so results match a brute-force search on any cluster.

Anchors and rows are hash-partitioned by id into bounded-size blocks, so no label or vector can cause skew. Each task
multiplies an anchor block by a row block and keeps only the top k per anchor. Nothing is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fadeaway.llm.residue_products import SCORE_LIMIT, ResidueMatrix, inner_products
from fadeaway.workspace import ScratchFolder

# Sized so that the anchor-by-row score matrix fits in the CPU cache.
_ANCHOR_BATCH_SIZE = 64
_ROWS_AT_ONCE = 2048
# Per-row overhead, in vector components, so that blocks of short vectors are also bounded.
_ROW_COMPONENTS = 16
_EXCLUDED_SENTINEL = 2 * SCORE_LIMIT
_NOT_FOUND = np.iinfo(np.uint64).max
_HIT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


@dataclass(frozen=True)
class Mining:
    """Settings for hard negative mining.

    Each anchor gets up to ``positives`` positives, and each positive up to ``negatives`` negatives. A negative must
    score between ``min_percent`` and ``max_percent`` of its positive, inclusive. A component x is quantised to
    ``floor(scale * x)``. ``block_components`` sets the approximate block size and does not affect results.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256
    block_components: int = 2**22

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative and percentages that ascend from 0 to 100."
            )


class _VectorChunk:
    """A subset of a block's rows, sorted by id."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by("vec_id")
        self.ids, self.labels = (
            self.rows[name].to_numpy() for name in ("vec_id", "label")
        )
        vectors = self.rows["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), lengths.max()), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        self.residues = ResidueMatrix(matrix)


def _iter_chunks(block: pa.Table, chunk_size: int) -> Iterator[_VectorChunk]:
    """Split a block into chunks in label order, so that the search for positives can skip most chunk pairs."""
    sorted_block = block.sort_by("label")
    return (
        _VectorChunk(sorted_block.slice(start, chunk_size))
        for start in range(0, len(sorted_block), chunk_size)
    )


def _iter_smallest_gaps(
    gaps: np.ndarray, ids: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's ``count`` smallest gaps in ascending order, with their ids. Ties are broken by position."""
    row_indices = np.arange(len(gaps))
    for _ in range(count):
        min_indices = gaps.argmin(axis=1)
        yield gaps[row_indices, min_indices], ids[min_indices]
        gaps[row_indices, min_indices] = _NOT_FOUND


def _search_top_k(
    anchors: _VectorChunk, chunks: Sequence[_VectorChunk], same_label: bool, count: int
) -> Iterator[pa.Table]:
    """Yield the ``count`` highest-scoring rows within each of the anchors' score ``windows``."""
    window_lists = anchors.rows["windows"].combine_chunks()
    anchor_idx = window_lists.value_parent_indices().to_numpy()
    windows = window_lists.flatten()
    low, high = (windows.field(name).to_numpy()[:, None] for name in ("low", "high"))
    candidates = []
    for chunk in chunks:
        if same_label and (
            chunk.labels.max() < anchors.labels.min()
            or anchors.labels.max() < chunk.labels.min()
        ):
            continue
        label_eq = anchors.labels[:, None] == chunk.labels
        scores = inner_products(anchors.residues, chunk.residues)
        np.putmask(
            scores,
            ~label_eq | (anchors.ids[:, None] == chunk.ids) if same_label else label_eq,
            _EXCLUDED_SENTINEL,
        )
        # Scores above the window have negative gaps, which wrap around as unsigned integers and sort last.
        gaps = scores[anchor_idx]
        candidates.extend(
            _iter_smallest_gaps(
                np.subtract(high, gaps, out=gaps).view(np.uint64), chunk.ids, count
            )
        )
    if candidates:
        gaps, ids = (np.stack(columns, axis=1) for columns in zip(*candidates))
        order = np.lexsort((ids, gaps))[:, :count]
        gaps, ids = (
            np.take_along_axis(values, order, axis=1) for values in (gaps, ids)
        )
        in_window = gaps <= (high - low).view(np.uint64)
        window_idx = in_window.nonzero()[0]
        positives = (
            windows.field(name).take(window_idx)
            for name in ("positive_id", "positive_score")
        )
        scores = (high - gaps.view(np.int64))[in_window]
        yield pa.table(
            [anchors.ids[anchor_idx[window_idx]], *positives, ids[in_window], scores],
            names=_HIT_COLUMNS,
        )


def _make_tile_searcher(
    same_label: bool, count: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        chunks = list(_iter_chunks(rows, _ROWS_AT_ONCE))
        hits = [pa.schema(dict.fromkeys(_HIT_COLUMNS, pa.int64())).empty_table()]
        for anchor_chunk in _iter_chunks(anchors, _ANCHOR_BATCH_SIZE):
            hits.extend(_search_top_k(anchor_chunk, chunks, same_label, count))
        return pa.concat_tables(hits).combine_chunks()

    return search_tile


def _rank_candidates(
    anchors: DataFrame,
    rows: DataFrame,
    blocks: tuple[int, int],
    same_label: bool,
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows per anchor and score window, with their ``rank``, using a grid of ``blocks``."""

    def assign_block(num_blocks: int) -> Column:
        return F.expr(f"int(pmod(xxhash64(vec_id), {num_blocks}))")

    def explode_blocks(num_blocks: int) -> Column:
        return F.expr(f"explode(sequence(0, {num_blocks - 1}))")

    queries = anchors.select(
        assign_block(blocks[0]).alias("down"),
        explode_blocks(blocks[1]).alias("across"),
        "*",
    )
    # Both sides derive from the same table, so re-alias one side to avoid ambiguous column references.
    aliased = (F.col(name).alias(name) for name in rows.columns)
    candidates = rows.select(
        explode_blocks(blocks[0]).alias("down"),
        assign_block(blocks[1]).alias("across"),
        *aliased,
    )
    tiles = queries.groupBy("down", "across").cogroup(
        candidates.groupBy("down", "across")
    )
    hits = tiles.applyInArrow(
        _make_tile_searcher(same_label, count),
        ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
    )
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "vec_id"
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= count
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantise valid embeddings and deduplicate by id. The norm check rejects null, NaN and infinite components."""
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * double(x)) + 1, 2))"
    valid_rows = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < {SCORE_LIMIT}D"
    )
    vector = F.expr(
        f"transform(embedding, x -> int(floor({scale} * double(x)))) AS vector"
    )
    payload = F.struct(
        "label", vector, is_anchor.eqNullSafe(True).alias("is_anchor")
    ).alias("row")
    rows = (
        valid_rows.select(F.col("vec_id").cast("bigint"), payload)
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
    )
    return rows.selectExpr(
        "vec_id", "xxhash64(row.label) AS label", "row.vector", "row.is_anchor"
    )


def _grid(rows: DataFrame, block_components: int) -> tuple[int, int]:
    """Return anchor and row block counts large enough to bound the block size and give every core a tile."""
    num_anchors, num_rows, max_dim = rows.selectExpr(
        "count_if(is_anchor)", "count(*)", "max(size(vector))"
    ).first()
    block_size = max(block_components // ((max_dim or 0) + _ROW_COMPONENTS), 1)
    height = num_anchors // block_size + 1
    return height, max(
        num_rows // block_size + 1,
        math.ceil(rows.sparkSession.sparkContext.defaultParallelism / height),
    )


def _score_window_sql(
    positive_id: str, positive_score: str, low: object, high: object
) -> str:
    return f"struct({positive_id} AS positive_id, {positive_score} AS positive_score, {low} AS low, {high} AS high)"


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: Mining = Mining()
) -> DataFrame:
    """Mine triplets for the rows matching ``is_anchor``. Requires ``vec_id``, ``embedding`` and ``label`` columns.

    An anchor's positives are the highest-scoring other rows with the same label. Each positive's negatives are the
    highest-scoring rows with a different label within its score window. Ties are broken by ascending id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.
    Positives with no negative in their window are omitted, and empty input gives an empty result.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if its quantised
    squared norm would be about 2**61 or more. Shorter vectors, including empty ones, are zero-padded. Rows are
    deduplicated by id, keeping the smallest label and then the smallest vector. Other columns are ignored.
    """
    vectors = ScratchFolder(embeddings.sparkSession, "vectors").hold(
        _quantise_embeddings(embeddings, is_anchor, config.scale)
    )
    anchors = vectors.filter("is_anchor").drop("is_anchor")
    find_top_k = partial(
        _rank_candidates,
        rows=vectors.drop("is_anchor"),
        blocks=_grid(vectors, config.block_components),
    )

    unbounded_window = F.expr(
        f"array({_score_window_sql('0L', '0L', -SCORE_LIMIT, SCORE_LIMIT)})"
    )
    positives = find_top_k(
        anchors.withColumn("windows", unbounded_window),
        same_label=True,
        count=config.positives,
    )
    low, high = (
        f"bigint({rounding}(CAST(score AS DECIMAL(20, 0)) * {percent} * 0.01))"
        for rounding, percent in (
            ("ceil", config.min_percent),
            ("floor", config.max_percent),
        )
    )
    windows = (
        positives.selectExpr(
            "anchor_id AS vec_id",
            f"{_score_window_sql('vec_id', 'score', low, high)} AS window",
        )
        .filter("window.low <= window.high")
        .groupBy("vec_id")
        .agg(F.collect_list("window").alias("windows"))
    )
    return find_top_k(
        anchors.join(windows, "vec_id"), same_label=False, count=config.negatives
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
