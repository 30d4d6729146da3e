"""Tests for SimHash, Hamming search and benchmark leak detection against brute-force references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fadeaway.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchConfig,
    find_leaks,
    compute_shingle_weights,
)
from fadeaway.llm.simhash import HammingIndex
from tests.comparing import collect_rows
from tests.llm.corpora import documents, edit_words, generate_text

BENCHMARK_ITEMS = [
    f"which of these is {generate_text(num_words, 500 + num_words)}"
    for num_words in (12, 25, 26, 60)
]
TEXTS = [
    f"{generate_text(40, 1)} {BENCHMARK_ITEMS[0]} {generate_text(40, 2)}",
    BENCHMARK_ITEMS[1].upper().replace(" ", ",\n"),
    f"{generate_text(9, 3)} {edit_words(BENCHMARK_ITEMS[3], [20, 41])} {BENCHMARK_ITEMS[2]}",
    f"which of these is {generate_text(80, 4)}",
    " ".join(BENCHMARK_ITEMS[3].split()[:24]),
    " ".join(BENCHMARK_ITEMS[3].split()[24:48]),
    " ".join(reversed(BENCHMARK_ITEMS[3].split())),
    "",
]


@pytest.fixture(scope="module")
def weight_table(spark):
    return compute_shingle_weights(
        documents(spark, list(enumerate(BENCHMARK_ITEMS))),
        LeakSearchConfig().shingle_words,
    )


def find_leaks_per_text(
    spark, texts: list[str], items: list[str], config: LeakSearchConfig
) -> list[list[dict]]:
    benchmark_df = documents(spark, list(enumerate(items))).selectExpr(
        "doc_id AS item_id", "text"
    )
    leaks_df = find_leaks(
        documents(spark, list(enumerate(texts))), benchmark_df, config
    )
    return [leaks for *_, leaks in collect_rows(leaks_df.orderBy("doc_id"))]


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 4), (3, 4), (11, 4), (20, 7), (20, 21)]
)
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=400, dtype=np.uint64)
    groups = np.arange(400) % 3
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: radius + i % 2])
        for i in range(400)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = (np.bitwise_count(queries[:, None] ^ fingerprints) <= radius) & (
        groups[:, None] == groups
    )
    actual = HammingIndex(fingerprints, groups, radius, blocks).search(queries, groups)
    np.testing.assert_array_equal(actual, np.nonzero(expected))


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(threshold=0.1, radius=30),
        LeakSearchConfig(radius=3),
    ],
)
def test_window_pruning_preserves_all_matches(search, weight_table):
    index = BenchmarkIndex(
        pa.array(range(len(BENCHMARK_ITEMS))),
        pa.array(BENCHMARK_ITEMS),
        search,
        weight_table,
    )

    def compute_simhash_and_bag(hashes: np.ndarray) -> tuple[np.ndarray, Counter]:
        weights, bag = index.weights_of(hashes), Counter()
        for shingle, weight in zip(hashes.tolist(), weights.tolist()):
            bag[shingle] += weight
        bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
        return 2 * weights @ bits > weights.sum(), bag

    for text, leaks in zip(TEXTS, index.leaks(pa.array(TEXTS)).to_pylist()):
        hashes, expected = index.shingles_of(pa.array([text]))[0], {}
        for item_id, item in enumerate(BENCHMARK_ITEMS):
            item_hashes = index.shingles_of(pa.array([item]))[0]
            item_bits, item_bag = compute_simhash_and_bag(item_hashes)
            for start in range(len(hashes) - len(item_hashes) + 1):
                window_bits, window_bag = compute_simhash_and_bag(
                    hashes[start : start + len(item_hashes)]
                )
                similarity = (item_bag & window_bag).total() / (
                    item_bag | window_bag
                ).total()
                if (
                    item_bits != window_bits
                ).sum() <= search.radius and similarity >= search.threshold:
                    expected[item_id] = max(expected.get(item_id, 0), similarity)
        assert {leak["item_id"]: leak["similarity"] for leak in leaks} == pytest.approx(
            expected
        )


@pytest.mark.parametrize("part_bytes", [2**20, 400])
def test_detects_verbatim_and_edited_items_without_false_positives(spark, part_bytes):
    benchmark_df = documents(
        spark, [*enumerate(BENCHMARK_ITEMS), (0, BENCHMARK_ITEMS[0]), (9, None)]
    ).selectExpr("doc_id AS item_id", "text")
    leaks_df = find_leaks(
        documents(spark, list(enumerate(TEXTS))),
        benchmark_df,
        LeakSearchConfig(part_bytes=part_bytes),
    )
    actual = {
        doc_id: [(leak["item_id"], leak["first_word"]) for leak in leaks]
        for doc_id, *_, leaks in collect_rows(leaks_df)
    }
    assert actual == {
        0: [(0, 40)],
        1: [(1, 0)],
        2: [(2, 73), (3, 9)],
        3: [],
        4: [],
        5: [],
        6: [],
        7: [],
    }


def test_default_radius_has_90_percent_recall_on_heavily_edited_items(weight_table):
    items = [generate_text(20 + seed % 30, 700 + seed) for seed in range(300)]
    texts = pa.array(
        edit_words(item, range(seed % 7, len(item.split()), 11))
        for seed, item in enumerate(items)
    )
    approx_count, exact_count = (
        len(
            BenchmarkIndex(pa.array(range(300)), pa.array(items), config, weight_table)
            .leaks(texts)
            .flatten()
        )
        for config in (LeakSearchConfig(), LeakSearchConfig(radius=64, blocks=16))
    )
    assert exact_count > 250 and approx_count >= 0.9 * exact_count


def test_template_weights_are_independent_of_benchmark_partitioning(spark):
    items = [
        f"{generate_text(24, 1)} {generate_text(10, 800 + seed)}" for seed in range(6)
    ]
    texts = [
        f"{generate_text(24, 1)} {generate_text(10, 2)}",
        edit_words(items[4], [30]),
        None,
    ]
    unsplit_leaks, split_leaks = (
        find_leaks_per_text(spark, texts, items, LeakSearchConfig(part_bytes=size))
        for size in (2**20, 400)
    )
    assert unsplit_leaks == split_leaks
    assert [[leak["item_id"] for leak in leaks] for leaks in unsplit_leaks] == [
        [],
        [4],
        [],
    ]


def test_detects_short_items_and_unsegmented_scripts_and_breaks_ties_by_highest_id(
    spark,
):
    items = [
        "世界上最高的山是哪一座？",
        "ภูเขาที่สูงที่สุดคืออะไร",
        "Quux frobnicates",
        "quux, frobnicates!",
        "?",
    ]
    texts = [
        f"请问{items[0]}我不知道",
        f"ถามว่า{items[1]}ครับ",
        "the quux frobnicates it",
        "quux never frobnicates 山",
    ]
    actual = find_leaks_per_text(spark, texts, items, LeakSearchConfig())
    assert [[leak["item_id"] for leak in leaks] for leaks in actual] == [
        [0],
        [1],
        [3, 2],
        [],
    ]
