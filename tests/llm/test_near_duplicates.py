"""Test SetSketch, connected components and near-duplicate grouping against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from fadeaway.llm import near_duplicates
from fadeaway.llm.arrays import lengths_to_offsets
from fadeaway.llm.components import connected_components
from fadeaway.llm.frames import scratch_tables
from fadeaway.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from fadeaway.llm.set_sketch import estimate_similarity, merge_sketches, sketch_sets
from fadeaway.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparing import collect_rows
from tests.llm.corpora import documents, edit_words, generate_text

ELEMENTS = np.random.default_rng(0).integers(2**64, size=60_000, dtype=np.uint64)


def sketch(*sets: np.ndarray, registers: int = 160) -> np.ndarray:
    return sketch_sets(
        np.concatenate(sets), lengths_to_offsets([*map(len, sets)]), registers
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_duplicates_brute_force(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    )


def corpus() -> list[tuple]:
    hub_text = generate_text(104, 1)
    chain_text = generate_text(204, 2)
    template = generate_text(80, 3)
    texts = [
        hub_text,
        *(edit_words(hub_text, [5 + i % 40, 55 + i % 43], f"m{i}") for i in range(70)),
    ]
    texts += [
        edit_words(chain_text, range(5, 5 + 18 * steps, 6)) for steps in range(10)
    ]
    texts += [f"{template} {generate_text(13, seed)}" for seed in range(100, 150)]
    texts += [
        generate_text(84, 4),
        generate_text(104, 4),
        generate_text(83, 5),
        generate_text(104, 5),
    ]
    texts += [generate_text(50, 6)] * 9 + [
        generate_text(50, 6).upper().replace(" ", "\n\t")
    ]
    texts += [None, "", "", " ", "One", "one", "a b", "b a", "a  B", "É", "é"]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def test_sketch_depends_only_on_its_set_and_merges_by_max():
    left = ELEMENTS[:700]
    right = ELEMENTS[500:5000]
    singleton = ELEMENTS[:1]
    sketches = sketch(left, ELEMENTS[:0], right, singleton, ELEMENTS[:5000][::-1])
    np.testing.assert_array_equal(
        sketches[[0, 3]], [sketch(left)[0], sketch(singleton)[0]]
    )
    np.testing.assert_array_equal(merge_sketches(sketches[0], sketches[2]), sketches[4])
    assert not sketches[1].any() and sketches[3].all()


@pytest.mark.parametrize(
    ("first", "second", "shared"),
    [(9, 9, 8), (80, 100, 80), (150, 150, 50), (50, 200, 0)],
)
def test_register_match_rate_and_estimate_approximate_jaccard_similarity(
    first, second, shared
):
    similarity = shared / (first + second - shared)
    match_rates = []
    estimates = []
    for pool in ELEMENTS.reshape(200, -1):
        pair = sketch(pool[:first], pool[first - shared :][:second])
        match_rates.append((pair[0] == pair[1]).mean())
        estimates.extend(
            estimate_similarity(pair[0], first, pair[1:], np.array([second]))
        )
    assert np.mean(match_rates) == pytest.approx(similarity, abs=0.01)
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert (
        np.std(estimates) <= 1.15 * np.sqrt(similarity * (1 - similarity) / 160) + 0.002
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 200)), (7, 7)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables("test") as materialize:
        actual = dict(
            collect_rows(
                connected_components(
                    spark.createDataFrame(edges, "a long, b long"), materialize
                )
            )
        )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_groups_match_brute_force_with_small_tiles_and_broadcast_disabled(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_SIDE_TEXTS", 6)
    with setting(BROADCAST_BYTES_SETTING, "-1"):
        grouped_df = group_near_duplicates(documents(spark, corpus()))
        actual = collect_rows(grouped_df.select("doc_id", "n_shingles", "component_id"))
    assert sorted(actual) == cluster_duplicates_brute_force(corpus())


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(100, seed) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, edit_words(first, [50])),
        (None, second),
        (None, second),
    ]
    rows += [
        (9, third),
        (8, edit_words(third, [3])),
        (8, edit_words(third, [90])),
        (1, None),
        (2, ""),
        (2, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[0] for row in collect_rows(deduplicated_df)), key=str) == [
        1,
        2,
        2,
        5,
        8,
        None,
    ]


def test_prunes_templated_page_comparisons_without_missing_duplicates(
    spark, monkeypatch
):
    row_counts = []
    original_compare = near_duplicates._compare
    monkeypatch.setattr(near_duplicates, "_SIDE_TEXTS", 8)
    monkeypatch.setattr(
        near_duplicates,
        "_compare",
        lambda *args: row_counts.append(args[0].count()) or original_compare(*args),
    )
    pages = [
        f"{generate_text(100, 1)} {generate_text(18, 1000 + seed)}"
        for seed in range(400)
    ]
    threshold_pair = [
        f"{generate_text(100, 1)} {generate_text(num_words, num_words)}"
        for num_words in (11, 13)
    ]
    rows = list(enumerate([*pages, edit_words(pages[0], [117]), *threshold_pair]))
    grouped_df = group_near_duplicates(documents(spark, rows))
    expected = cluster_duplicates_brute_force(rows)
    assert (
        sorted(collect_rows(grouped_df.select("doc_id", "n_shingles", "component_id")))
        == expected
    )
    assert len({row[2] for row in expected}) == len(rows) - 2
    assert sum(row_counts) < 25 * len(rows)
