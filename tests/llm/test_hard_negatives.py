"""Test residue inner products against integer arithmetic and hard-negative mining against brute force on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fadeaway.llm.hard_negatives import Mining, mine_hard_negatives
from fadeaway.llm.residue_products import ResidueMatrix, choose_primes, inner_products
from tests.comparing import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def mine_negatives_brute_force(
    rows: list[tuple], anchor_step: int, mining: Mining
) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e20 for x in vector
        ):
            entry = label, [math.floor(mining.scale * x) for x in vector]
            valid_rows[vec_id] = min(valid_rows.get(vec_id, entry), entry)
    triplets = []
    for anchor, (label, anchor_vec) in valid_rows.items():
        if anchor % anchor_step:
            continue
        scores = {
            other: sum(x * y for x, y in zip(anchor_vec, valid_rows[other][1]))
            for other in valid_rows.keys() - {anchor}
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if valid_rows[other][0] == label][
            : mining.positives
        ]:
            low, high = (
                mining.min_percent * scores[positive],
                mining.max_percent * scores[positive],
            )
            candidates = [
                other
                for other in ranked
                if valid_rows[other][0] != label and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(candidates[: mining.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triplets


@pytest.mark.parametrize(
    ("components", "largest"),
    [(0, 1), (1, 2**30), (3, 1), (64, 150), (513, 4096), (3000, 2**24)],
)
def test_inner_products_are_exact_beyond_float_precision(components, largest):
    rng = np.random.default_rng(components)
    left, right = (
        rng.integers(-largest, largest + 1, (num_rows, components))
        for num_rows in (40, 30)
    )
    left[0], left[1], right[0] = largest, -largest, largest
    np.testing.assert_array_equal(
        inner_products(ResidueMatrix(left), ResidueMatrix(right)), left @ right.T
    )


@pytest.mark.parametrize("components", [64, 512, 1500])
def test_inner_products_are_exact_for_max_residues(components):
    max_residues = np.array(
        [
            sign * (prime // 2)
            for prime in choose_primes(2**40, components)
            for sign in (1, -1)
        ]
    )
    vectors = max_residues[:, None].repeat(components, axis=1)
    np.testing.assert_array_equal(
        inner_products(ResidueMatrix(vectors), ResidueMatrix(vectors)),
        vectors @ vectors.T,
    )


@pytest.mark.parametrize(
    "mining", [Mining(), Mining(2, 7, 0, 100, scale=2, block_components=600)]
)
def test_triplets_match_brute_force_on_edge_cases_across_block_sizes(spark, mining):
    rng = np.random.default_rng(3)
    rows = [
        (i - 20, rng.normal(size=6).round(1).tolist(), max(int(rng.integers(-4, 5)), 0))
        for i in range(300)
    ]
    rows += (
        [(1000 + i, [0.5] * 6, i % 3) for i in range(100)]
        + rows[:30]
        + [(5, [9.0] * 6, 0)]
    )
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0],
        [1.0] * 9,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e30],
        [1e6] * 6,
    ]
    rows += [(2000 + 5 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0] * 6, 1),
        (3000, [1.0] * 6, None),
        (3005, [1.0] * 6, 77),
        (2**62, [7e5] * 6, 2),
    ]
    colliding_columns = dict.fromkeys(
        ["vector", "score", "rank", "windows", "down", "row", "is_anchor"],
        F.lit("mine"),
    )
    embeddings = spark.createDataFrame(rows, SCHEMA).withColumns(colliding_columns)
    expected = mine_negatives_brute_force(rows, 5, mining)
    assert len(expected) > 1000
    assert_same_rows(
        mine_hard_negatives(embeddings, F.col("vec_id") % 5 == 0, mining), expected
    )


def test_multi_chunk_block_breaks_ties_by_id(spark):
    rng = np.random.default_rng(4)
    rows = [
        (i, rng.integers(-2, 3, 4).astype(float).tolist(), i % 3) for i in range(40_000)
    ]
    triplets_df = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5000 == 0
    )
    assert_same_rows(triplets_df, mine_negatives_brute_force(rows, 5000, Mining()))


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1), (2, [1.0], 1)], [(0, [1.0], 1)]])
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert (
        mine_hard_negatives(
            spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0
        ).collect()
        == []
    )
