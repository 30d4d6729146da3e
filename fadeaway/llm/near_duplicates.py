"""Near-duplicate clustering: the connected components of all document pairs with similar shingle sets.

Identical texts are deduplicated into one node. Nodes that match on a band of SetSketch registers share an LSH bucket,
and every pair in a bucket is covered without being enumerated. The first pass compares each member with the bucket's
smallest node (the pivot), which connects most of a cluster at linear cost. The second pass compares only members of
different components. In large buckets, such as those of pages built from one template, it also skips pairs in which
both texts have too many unique shingles. Comparisons run in tiles of bounded size, estimate similarity before
verifying it, and return a spanning forest rather than all edges.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    run_offsets,
    to_struct_array,
)
from fadeaway.llm.components import connected_components
from fadeaway.llm.frames import (
    BATCH_BYTES,
    Materializer,
    join_to_documents,
    digest,
    map_groups,
    map_texts,
    scratch_tables,
)
from fadeaway.llm.set_sketch import REGISTER_DTYPE, sketch_sets
from fadeaway.llm.shingle_sets import (
    SimilarityConfig,
    find_tile_edges,
    build_shingle_sets,
)
from fadeaway.operators.columns import summarize, make_unique_column_name
from fadeaway.operators.joins import join_lookup
from fadeaway.workspace import materialize_and_measure

# Each block (one side of a tile) has about this many texts, or fewer if they contain more than this many shingles.
_SIDE_TEXTS = 128
_SIDE_SHINGLES = 2**18
# Sentinel group id (`camp`) for mutually dissimilar texts. All other groups are components, identified by node id.
_DISTINCTIVE = -1


def _compute_sketch(text: str, similarity: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
        sketches = sketch_sets(shingles, offsets, similarity.registers)
        sketch_offsets = np.arange(len(texts) + 1) * similarity.registers
        return to_struct_array(
            n_shingles=np.diff(offsets),
            sketch=to_binary_array(sketches.ravel(), sketch_offsets),
        )

    return map_texts(
        text, sketch_batch, "n_shingles bigint, sketch binary", BATCH_BYTES // 4
    )


def _get_colliding_bucket_members(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-node buckets, each with its bucket's ``pivot`` and the ``load`` it adds to a tile."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    keys = ", ".join(
        f"xxhash64({i}, substring(sketch, {i * band_bytes + 1}, {band_bytes}))"
        for i in range(similarity.bands)
    )
    members = texts.filter("n_shingles > 0").selectExpr(
        "node",
        f"greatest(n_shingles, {_SIDE_SHINGLES // _SIDE_TEXTS}) AS load",
        f"explode(array({keys})) AS bucket",
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    return join_lookup(
        members,
        buckets.filter("pivot != last").drop("last"),
        ["bucket"],
        ["node"],
        "inner",
    )


def _block_count_sql(load_sql: str) -> str:
    return f"int(ceil({load_sql} / {_SIDE_SHINGLES}))"


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that pair each pivot with all nodes in its buckets. Nodes sharing a tile are also compared."""
    neighbors = (
        members.filter("node != pivot").select("pivot", "node", "load").distinct()
    )
    pivots = neighbors.groupBy("pivot").agg(
        F.expr(f"{_block_count_sql('sum(load)')} AS sides")
    )
    neighbor_blocks = join_lookup(neighbors, pivots, ["pivot"], ["node"]).selectExpr(
        "pivot", "node", "int(pmod(xxhash64(node), sides)) AS side"
    )
    replicated_pivots = pivots.selectExpr(
        "pivot", "pivot AS node", "explode(sequence(0, sides - 1)) AS side"
    )
    return replicated_pivots.unionByName(neighbor_blocks).selectExpr(
        "xxhash64(pivot, side) AS tile",
        "node",
        "node AS label",
        "true AS asking",
        "true AS offered",
    )


def _summarize_bucket_groups(members: DataFrame) -> DataFrame:
    """Return each bucket's ``heaviest`` group and the block counts for the members ``inside`` and ``outside`` it."""
    group_loads = members.groupBy("bucket", "camp").agg(F.sum("load").alias("load"))
    return group_loads.groupBy("bucket").agg(
        F.expr("max_by(camp, (load, camp)) AS heaviest"),
        F.expr(f"{_block_count_sql('(sum(load) - max(load))')} AS outside"),
        F.expr(f"{_block_count_sql('max(load)')} AS inside"),
    )


def _find_dissimilar_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return nodes with so many shingles unique within ``texts`` that no two of them can be near duplicates.

    The similarity threshold limits the number of shingles outside the intersection per shingle inside it. Each of
    these nodes alone exceeds half of that limit, even if all its other shingles are in the intersection.
    """

    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, similarity.shingle_words)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    sets = texts.select(
        "node", map_texts("text", shingle_batch, "array<bigint>").alias("shingles")
    )
    exploded = sets.withColumn("size", F.size("shingles")).select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = summarize(
        exploded,
        ["shingle"],
        {"uses": "count(*)", "node": "min(node)", "size": "min(size)"},
    )
    unique_counts = shingle_stats.filter("uses = 1").groupBy("node", "size").count()
    return unique_counts.filter(
        f"2 * {similarity.percent} * count > {100 - similarity.percent} * (size - count)"
    ).select("node")


def _assign_remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    hold: Materializer,
) -> DataFrame:
    """Assign tiles for each bucket's pairs, except those within its heaviest group or involving its pivot.

    A group (``camp``) is a set of nodes that need not be compared with each other: a component, or the mutually
    dissimilar texts. Members outside the heaviest group are hash-partitioned into the bucket's first blocks
    (``side``), and members inside it into the remaining blocks.
    """
    non_pivots = join_lookup(
        members.filter("node != pivot"), components, ["node"], ["bucket"]
    )
    labelled = hold(
        non_pivots.select(
            "bucket", "node", "load", F.coalesce("root", "node").alias("label")
        )
    )
    with_groups = labelled.withColumn("camp", F.col("label"))
    buckets, n_large_buckets = materialize_and_measure(
        _summarize_bucket_groups(with_groups).filter("outside > 0"),
        "count_if(outside > 1)",
    )
    if n_large_buckets:
        large_bucket_members = join_lookup(
            labelled,
            buckets.filter("outside > 1").select("bucket"),
            ["bucket"],
            ["node"],
            "inner",
        )
        dissimilar = _find_dissimilar_nodes(
            candidates.join(large_bucket_members.select("node").distinct(), "node"),
            similarity,
        )
        flagged = join_lookup(
            labelled,
            dissimilar.withColumn("camp", F.lit(_DISTINCTIVE)),
            ["node"],
            ["bucket"],
        )
        with_groups = flagged.withColumn("camp", F.coalesce("camp", "label"))
        buckets = _summarize_bucket_groups(with_groups).filter("outside > 0")
    block_sql = "int(if(camp = heaviest, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside)))"
    return (
        join_lookup(with_groups, buckets, ["bucket"], ["node"], "inner")
        .withColumn("side", F.expr(block_sql))
        .withColumn(
            "facing",
            F.expr(
                "explode(sequence(0, outside + if(camp = heaviest, 0, inside) - 1))"
            ),
        )
        .selectExpr(
            "xxhash64(bucket, least(side, facing), greatest(side, facing)) AS tile",
            "node",
            "label",
            "side <= facing AS asking",
            "side >= facing AS offered",
        )
    )


def _compare(
    seats: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the nodes that ``seats`` assigns to each tile and return the edges found between their labels."""

    def find_edges(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        sketches = (
            get_binary_buffers(batch["sketch"])[0]
            .view(REGISTER_DTYPE)
            .reshape(len(batch), -1)
        )
        tile_ids, *columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "label", "asking", "offered")
        )
        edges = []
        for start, end in pairwise(run_offsets(tile_ids)):
            sets = (
                shingles[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            edges += find_tile_edges(
                *(column[start:end] for column in columns),
                sketches[start:end],
                sets,
                similarity,
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
        )

    return map_groups(
        seats.join(candidates, "node"),
        "tile",
        "text",
        find_edges,
        "node bigint, root bigint",
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, hold: Materializer
) -> DataFrame:
    """Return one row per distinct text, with its shingle count, smallest document id and ``component_id``.

    ``leads`` marks the text that represents its component.
    """
    hashed = docs.select("doc_id", "text", digest("text").alias("digest"))
    sketched = hashed.withColumn("found", _compute_sketch("text", similarity)).groupBy(
        "digest", "found"
    )
    distinct = sketched.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    texts = hold(
        distinct.select(
            "*", "found.*", F.monotonically_increasing_id().alias("node")
        ).drop("found")
    )
    members = hold(_get_colliding_bucket_members(texts, similarity))
    candidate_nodes = hold(
        texts.join(members.select("node").distinct(), "node").select(
            "digest", "node", "sketch", "first_id"
        )
    )
    candidate_docs = join_lookup(
        hashed,
        candidate_nodes.select("digest", "first_id"),
        ["digest"],
        ["doc_id"],
        "inner",
    )
    first_docs = candidate_docs.filter("doc_id <=> first_id").select(
        "digest", F.make_valid_utf8("text").alias("text")
    )
    candidates = hold(
        first_docs.dropDuplicates(["digest"])
        .join(candidate_nodes, "digest")
        .select("node", "sketch", "text")
    )

    pivot_components = connected_components(
        _compare(_assign_pivot_tiles(members), candidates, similarity), hold
    )
    tile_assignments = _assign_remaining_tiles(
        members, pivot_components, candidates, similarity, hold
    )
    merged_components = connected_components(
        _compare(tile_assignments, candidates, similarity), hold
    )
    labelled = (
        texts.drop("sketch")
        .join(pivot_components, "node", "left")
        .withColumn("star", F.coalesce("root", "node"))
    )
    joined = join_lookup(
        labelled.drop("root"),
        merged_components.toDF("star", "root"),
        ["star"],
        ["node"],
    )
    clustered = hold(joined.withColumn("root", F.coalesce("root", "star")))
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    representatives = (
        clustered.groupBy("root")
        .agg(F.min(sort_key).alias("leader"), F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    return join_lookup(clustered, representatives, ["root"], ["node"]).selectExpr(
        "digest",
        "n_shingles",
        "first_id",
        "copies",
        "coalesce(leader.first_id, first_id) AS component_id",
        "coalesce(leader.digest = digest, true) AS leads",
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, the shingle set size, and ``component_id``, the smallest ``doc_id`` in the row's cluster.

    Every row is returned, and duplicate rows get the same values. Null texts and texts without words match nothing.
    Rows with a null id still connect other rows but never supply the component id, so a component containing only
    such rows has a null id.
    """
    with scratch_tables("near-duplicates") as materialize:
        clusters = _cluster_texts(docs, similarity, materialize).select(
            "digest", "n_shingles", "component_id"
        )
        clustered = join_to_documents(
            docs, clusters, {"digest": digest("text")}, about_all=True
        )
    return clustered.withColumn(
        "component_id", F.expr("if(n_shingles = 0, doc_id, component_id)")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, even with duplicate rows or null ids.

    Texts without words belong to no cluster and are all kept. The result has the same columns as ``docs``.
    """
    cluster_col = make_unique_column_name(docs, "verdict")
    with scratch_tables("near-duplicates") as materialize:
        duplicates = _cluster_texts(docs, similarity, materialize).filter(
            "n_shingles > 0 AND (copies > 1 OR NOT leads)"
        )
        cluster_lookup = duplicates.select(
            "digest", F.struct("digest", "first_id", "leads").alias(cluster_col)
        )
        joined = join_to_documents(docs, cluster_lookup, {"digest": digest("text")})
    representatives = joined.filter(
        f"{cluster_col}.leads AND doc_id <=> {cluster_col}.first_id"
    ).dropDuplicates([cluster_col])
    return (
        joined.filter(f"{cluster_col} IS NULL").union(representatives).drop(cluster_col)
    )
