"""Test suffix arrays and repeated-passage removal against brute force."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fadeaway.llm.anchors import find_anchors
from fadeaway.llm.arrays import lengths_to_offsets
from fadeaway.llm.repeats import RepeatSearchConfig, find_repeats, remove_repeated_bytes
from fadeaway.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from tests.comparing import collect_records
from tests.llm.corpora import documents, edit_words, generate_text

SHORT_BYTE_STRINGS = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=120
).map(bytes)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def compute_removal_masks_brute_force(
    rows: list[tuple], window: int
) -> dict[int, list[bool]]:
    seen, masks = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        masks[doc_id] = [False] * len(data)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                masks[doc_id][start : start + window] = [True] * window
            seen.add(data[start : start + window])
    return masks


def corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(60, 1, "bb")
    line = generate_text(11, 2)
    texts = [
        f"{generate_text(30, seed)} {passage[rng.randrange(50) :]} {generate_text(9, -seed)}"
        for seed in range(10, 40)
    ]
    texts += [
        f"{generate_text(20, seed, 'cc')}\n{line}\n{generate_text(20, -seed, 'cc')}"
        for seed in range(40, 80)
    ]
    texts += [generate_text(90, 3)] * 25 + [
        edit_words(generate_text(90, 3), [position]) for position in range(0, 90, 7)
    ]
    texts += [
        generate_text(4000, 4),
        edit_words(generate_text(4000, 4), range(0, 4000, 300)),
        generate_text(40, 5) * 4,
        "ab" * 9000,
        "\0" * 400,
    ]
    texts += [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 100,
        "y" * 101,
        generate_text(50, 6)[:150],
        generate_text(50, 6)[150:],
    ]
    texts += [
        generate_text(50, 6)[100:200],
        "é" + generate_text(30, 7) + "é",
        "©" + generate_text(30, 7) + "è",
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 40, text) for i, text in enumerate(texts)]
    rows += [rows[0], rows[1], rows[1], (None, generate_text(90, 3))]
    rng.shuffle(rows)
    return rows


@HYPOTHESIS_SETTINGS
@given(SHORT_BYTE_STRINGS, st.integers(1, 3), st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_naive_sort(block, copies, depth):
    text = block * copies
    prefixes = [
        (text + bytes(depth))[start : start + depth] for start in range(len(text))
    ]
    expected = sorted(range(len(text)), key=prefixes.__getitem__)
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([prefixes[i], prefixes[j]]))
        for i, j in zip(expected, expected[1:])
    ]
    assert build_lcp_array(
        np.frombuffer(text, np.uint8), suffix_array, depth
    ).tolist() == [0, *expected_lcp]


@HYPOTHESIS_SETTINGS
@given(st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=5), st.integers(1, 30))
def test_every_window_has_one_anchor_and_equal_windows_share_key(texts, window):
    anchors = find_anchors(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets([*map(len, texts)]),
        window,
    )
    keys = {
        (text_index, start + i): key
        for key, text_index, start, count, _ in zip(*anchors)
        for i in range(count)
    }
    assert (
        len(keys)
        == anchors.count.sum()
        == sum(max(len(text) - window + 1, 0) for text in texts)
    )
    key_by_content = {}
    for (text_index, start), key in keys.items():
        assert (
            key_by_content.setdefault(texts[text_index][start : start + window], key)
            == key
        )
    for _, text_index, start, count, recurs in zip(*anchors):
        assert (
            recurs
            or len(
                {texts[text_index][i : i + window] for i in range(start, start + count)}
            )
            == count
        )


def test_merge_runs_returns_all_but_lowest_rank_per_string():
    runs = [
        ([b"a\0", b"ab", b"cc"], [5, 1, 7]),
        ([b"a\0", b"cc", b"zz"], [2, 8, 3]),
        ([b"\0a", b"cc"], [9, 6]),
    ]
    duplicate_ranks = merge_runs(
        [(np.array(strings, "S2"), np.array(ranks)) for strings, ranks in runs]
    )
    assert sorted(duplicate_ranks) == [5, 7, 8]


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(100, lane_runs=3, shard_bytes=500, block_bytes=20_000),
        RepeatSearchConfig(window=17),
    ],
    ids=["standard", "many shards", "short window"],
)
def test_repeats_match_brute_force(spark, search):
    rows = corpus()
    expected = compute_removal_masks_brute_force(rows, search.window)
    repeats_df = find_repeats(documents(spark, rows), search)
    cleaned_columns = {
        "bytes": remove_repeated_bytes("text", "repeats"),
        "characters": remove_repeated_bytes("text", "repeats", True),
    }
    results = collect_records(repeats_df.withColumns(cleaned_columns))
    assert len(results) == len(rows)
    for row in results:
        removal_mask = expected[row["doc_id"]]
        boundaries = np.flatnonzero(np.diff([False, *removal_mask, False])).tolist()
        assert [
            boundary for span in row["repeats"] for boundary in span.values()
        ] == boundaries
        if row["text"] is None:
            assert row["bytes"] is None
            continue
        assert row["bytes"] == bytes(
            byte
            for byte, is_removed in zip(row["text"].encode(), removal_mask)
            if not is_removed
        )
        flags = iter(removal_mask)
        retained_chars = (
            char
            for char in row["text"]
            if not all([next(flags) for _ in char.encode()])
        )
        assert row["characters"].decode() == "".join(retained_chars)
