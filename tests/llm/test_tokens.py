"""Tests for token counting and sequence packing, using reference tokenizers and round-trip checks."""

import os
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fadeaway.llm import queries, tokenizing
from fadeaway.llm.cutting_stock import (
    plan_sequences,
    plan_with_cuts,
    price_patterns,
    solve_relaxation,
)
from fadeaway.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from fadeaway.llm.tokenizing import Encoder
from tests.comparing import collect_records, collect_rows
from tests.llm.corpora import make_edge_case_rows, documents, generate_text

FRAGMENTS = [
    *" \n\t\r.,!?'▁  \u0085́\x1c\0",
    " ",
    " ",
    "a",
    "The",
    "s",
    "re",
    "é",
    "ΟΣ",
    "7",
    "日",
    "🙂",
]
FRAGMENTS += ["<s>", "</s>", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=8,
)


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(
        get_tokenizer_path(name.replace(".tiktoken", ".json"))
    )
    tokenizer.encode_special_tokens = name.endswith(".tiktoken")
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder(get_tokenizer_path(name))


@pytest.mark.parametrize(
    "name",
    [
        "piece_bpe_32k.model",
        "word_bpe_49k.json",
        "byte_bpe_50k.json",
        "byte_bpe_50k.tiktoken",
    ],
)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_segmented_encoding_matches_reference_tokenizer(name, texts):
    expected = [library(name)(text) for text in texts]
    ids, offsets = encoder(name).encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected
    assert encoder(name).count(pa.array(texts)).tolist() == [*map(len, expected)]


def test_encodes_text_exceeding_batch_and_segment_cache_limits(monkeypatch):
    monkeypatch.setattr(tokenizing, "TEXT_BATCH_BYTES", 1000)
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 20_000)
    text = generate_text(2000, 1, "bb")
    name = "piece_bpe_32k.model"
    assert encoder(name).encode(pa.array([text]))[0].tolist() == library(name)(text)


def test_token_counts_match_reference_tokenizer(spark, awkward):
    expected_counts = [
        (row[0], len(library(queries.COUNTING_TOKENIZER)(row[1] or "")))
        for row in make_edge_case_rows()
    ]
    actual = collect_rows(
        queries.token_counts(spark, awkward).select("doc_id", "n_tokens", "over_limit")
    )
    assert Counter(actual) == Counter(
        (doc_id, n_tokens, n_tokens > 4096) for doc_id, n_tokens in expected_counts
    )


def test_knapsack_pricing_finds_highest_value_patterns():
    sizes = np.array([3, 4, 7, 9])
    prices = np.array([0.1, 0.22, 0.4, -0.1])
    feasible = [
        np.array(counts)
        for counts in product(range(7), repeat=4)
        if sizes @ counts <= 20
    ]
    patterns, values = price_patterns(sizes, prices, 20)
    assert values == pytest.approx(
        [max(prices @ pattern for pattern in feasible if pattern[i]) for i in range(4)]
    )
    assert patterns @ prices == pytest.approx(values) and (patterns @ sizes <= 20).all()


def test_column_generation_finds_optimum_missed_by_first_fit_decreasing():
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([1200.0, 600, 600, 600])
    patterns, pattern_counts = solve_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(900, rel=1e-5)
    assert pattern_counts @ patterns == pytest.approx(demand, rel=1e-5)


@pytest.mark.parametrize(
    ("pieces", "scale", "capacity"),
    [(3000, 1, 2048), (3000, 10**9, 2048), (2000, 1, 1001)],
)
def test_plan_packs_all_chunks_with_low_padding(pieces, scale, capacity):
    lengths = (
        np.random.default_rng(1).lognormal(6, 1, pieces).astype(int) % capacity + 1
    )
    histogram = {
        length: count * scale
        for length, count in Counter([*lengths.tolist(), capacity, 1]).items()
    }
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for pattern, copies in plan:
        assert 0 < sum(pattern.elements()) <= capacity
        packed_counts.update(
            {length: count * copies for length, count in pattern.items()}
        )
    assert packed_counts == histogram
    assert lengths.sum() * scale > 0.995 * capacity * (
        sum(copies for _, copies in plan) - scale
    )


@pytest.mark.parametrize(
    "lengths", [range(1025, 1101), [700], [1400], [2000], [683, 1500], [9]]
)
def test_hard_to_pack_lengths_are_split_to_reach_target_utilization(lengths):
    cuts, plan = plan_with_cuts(dict.fromkeys(lengths, 10**6), 2048, 0.99)
    assert all(
        sum(parts) == length and len(parts) <= 5 for length, parts in cuts.items()
    )
    assert (
        sum(sum(pattern.elements()) * copies for pattern, copies in plan)
        == sum(lengths) * 10**6
    )
    assert sum(lengths) * 10**6 > 0.99 * 2048 * sum(copies for _, copies in plan)


@pytest.mark.parametrize("seed", range(20))
def test_small_plan_is_within_one_sequence_of_brute_force_optimum(seed):
    lengths, packings = np.random.default_rng(seed).integers(4, 30, 9).tolist(), {()}
    for length in lengths:
        placements = (
            ((*loads, 0), i) for loads in packings for i in range(len(loads) + 1)
        )
        candidates = (
            [*filter(None, (*loads[:i], loads[i] + length, *loads[i + 1 :]))]
            for loads, i in placements
        )
        packings = {tuple(sorted(loads)) for loads in candidates if max(loads) <= 40}
    assert sum(copies for _, copies in plan_sequences(Counter(lengths), 40)) - min(
        map(len, packings)
    ) in (0, 1)


def test_splitting_chunks_preserves_token_order(spark):
    ids = np.arange(200 * 35, dtype="<u4").reshape(200, 35)
    chunks = pa.table(
        {
            "doc_id": range(200),
            "start": [0] * 200,
            "length": [35] * 200,
            "ids": list(map(bytes, ids)),
        }
    )
    packed = sorted(
        collect_rows(pack_chunks(spark.createDataFrame(chunks), capacity=64))
    )
    assert b"".join(chunk[3] for chunk in packed) == ids.tobytes()
    assert all(
        chunk_ids == ids[doc_id, start : start + length].tobytes()
        for doc_id, start, length, chunk_ids, *_ in packed
    )
    assert len({chunk[4] for chunk in packed}) <= ids.size / 64 / 0.99 + 2


def test_planning_does_not_hang_after_spark_starts():
    script = (
        "from fadeaway.llm.cutting_stock import plan_sequences\n"
        "from fadeaway.session import open_session\n"
        "open_session({'spark.master': 'local[1]'})\n"
        "assert plan_sequences(dict.fromkeys(range(1, 2049), 3), 2048)"
    )
    env_without_thread_limits = {
        name: value
        for name, value in os.environ.items()
        if not name.endswith("_NUM_THREADS")
    }
    root = Path(queries.__file__).parents[2]
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=root,
        env=env_without_thread_limits,
        check=True,
        timeout=180,
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(seed, generate_text(seed * 7 % 60, seed)) for seed in range(80)] + [
        (80, None)
    ] * 70
    name = queries.PACKING_TOKENIZER
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), name, 1, capacity=64), capacity=64
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df, 7, capacity=64))
    }
    assert sorted(sequences) == list(range(len(sequences)))
    restored = defaultdict(list)
    position_counts = Counter()
    for chunk in sorted(collect_records(packed_df), key=lambda chunk: chunk["start"]):
        ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], "<u4")
        restored[chunk["doc_id"]] += ids[chunk["offset"] :][: chunk["length"]].tolist()
        position_counts.update(
            (chunk["sequence_id"], chunk["offset"] + i) for i in range(chunk["length"])
        )
    assert restored == {
        doc_id: [*library(name)(text), 1] for doc_id, text in rows[:80]
    } | {80: [1] * 70}
    assert position_counts == {
        (seq_id, i): 1
        for seq_id, row in sequences.items()
        for i in range(row["n_tokens"])
    }
    for row in sequences.values():
        padding = 0 if row["n_tokens"].bit_count() == 1 else 64 - row["n_tokens"]
        assert (
            np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist()
            == [7] * padding
        )


def test_chunk_checksums_match_token_ids(spark, awkward):
    ids = np.array(
        [*library(queries.PACKING_TOKENIZER)(generate_text(40_000, 9005)), 1], "<u4"
    )
    chunks = collect_records(
        queries.packed_pieces(spark, awkward).filter("doc_id = 9005")
    )
    assert (
        sum(chunk["length"] for chunk in chunks) == len(ids) == chunks[0]["doc_tokens"]
    )
    assert all(
        chunk["ids_crc32"] == zlib.crc32(ids[chunk["start"] :][: chunk["length"]])
        for chunk in chunks
    )
