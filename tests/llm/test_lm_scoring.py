"""Test context-tree weighting against its recursive definition and on held-out text."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fadeaway.llm.arrays import row_hashes
from fadeaway.llm.blocks import unpack_records
from fadeaway.llm.context_trees import (
    CODE_LENGTH_DTYPE,
    code_lengths,
    distinct_grams,
    pack_leaves,
)
from fadeaway.llm.frames import scratch_tables
from fadeaway.llm.lm_scoring import END, choose_depth, score_documents
from tests.comparing import collect_records
from tests.llm.corpora import documents, generate_text


def iter_bit_decisions(text: str | None, depth: int):
    data = (
        bytes([END] * depth)
        + b" ".join((text or "").encode().lower().split())
        + bytes([END])
    )
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            (bits[:bit_index], data[i - depth : i][::-1], int(bits[bit_index]))
            for bit_index in range(8)
        )


def log_weighted(events: list[tuple[bytes, int]]) -> float:
    """Return the log of the weighted probability of a node's (remaining context, bit) events."""
    counts, kt_log_prob = [0, 0], 0.0
    for _, bit in events:
        kt_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
    if not events or not events[0][0]:
        return kt_log_prob
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    return np.logaddexp(
        kt_log_prob, sum(map(log_weighted, children.values()))
    ) - math.log(2)


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_scores_match_recursive_definition_across_blocks(spark, depth):
    # Predicting the last byte of each token requires nine bytes of context; any shorter context is ambiguous.
    suffix = " a--------a b--------b"
    rows = [
        *((i, generate_text(6, i, "bb") + suffix) for i in range(7)),
        (7, None),
        (8, "Unseen\t WORDS é"),
    ]
    trees = defaultdict(list)
    for _, text in rows[2:8]:
        for prefix, context, bit in iter_bit_decisions(text, depth):
            trees[prefix].append((context, bit))
    train_log_probs = defaultdict(
        float, {prefix: log_weighted(events) for prefix, events in trees.items()}
    )
    docs = documents(spark, rows).withColumn("learn", F.col("doc_id").between(2, 7))
    scores = {
        row["doc_id"]: row["score"]
        for row in collect_records(
            score_documents(docs, "learn", depth, block_bytes=200)
        )
    }
    for doc_id, text in (rows[0], rows[3], rows[7], rows[8]):
        events = iter_bit_decisions(text, depth)
        log_probs = (
            log_weighted([*trees[prefix], tuple(event)]) - train_log_probs[prefix]
            for prefix, *event in events
        )
        assert scores[doc_id] == pytest.approx(sum(log_probs) / math.log(10), rel=1e-6)


def test_next_byte_probabilities_sum_to_one(spark):
    text = generate_text(300, 1).encode()
    train_grams = np.array(
        [list(text[i : i + 3][::-1]) for i in range(len(text) - 2)], np.uint8
    )
    query_grams = np.array(
        [
            [[byte, *context[::-1]] for byte in range(256)]
            for context in (b"ta", b"a ", b"\1\2")
        ],
        np.uint8,
    )
    grams, inverse = distinct_grams(np.vstack([train_grams, *query_grams]))
    leaves = spark.createDataFrame(
        pack_leaves(
            grams,
            np.bincount(inverse[: len(train_grams)], minlength=len(grams)),
            groups=5,
        )
    )
    with scratch_tables("levels") as materialize:
        costs = dict(
            unpack_records(
                code_lengths(
                    leaves, 2, groups=5, buckets=3, hold=materialize
                ).toArrow(),
                CODE_LENGTH_DTYPE,
            ).tolist()
        )
    for next_bytes in query_grams:
        assert sum(
            2 ** -costs[key] for key in row_hashes(next_bytes).tolist()
        ) == pytest.approx(1)


def test_chosen_depth_matches_markov_order(spark):
    def generate_markov_text(seed: int) -> str:
        """Generate text where each letter is the sum of the previous two plus a random bit, modulo 6."""
        rng, letters = random.Random(seed), [0, 1]
        for _ in range(400):
            letters.append((letters[-1] + letters[-2] + rng.randrange(2)) % 6)
        return "".join("abcdef"[letter] for letter in letters)

    docs = documents(
        spark, [(seed, generate_markov_text(seed)) for seed in range(60)]
    ).withColumn("learn", F.lit(True))
    assert choose_depth(docs, "learn", least=1) == 2


def test_held_out_text_has_lower_cross_entropy_than_shuffled_or_foreign_text(spark):
    shuffled = "".join(
        np.random.default_rng(0).permutation(list(generate_text(200, 100)))
    )
    rows = [
        (-1, generate_text(200, 100)),
        (-2, shuffled),
        (-3, generate_text(200, 100, "cc")),
    ]
    docs = documents(
        spark, rows + [(seed, generate_text(300, seed)) for seed in range(30)]
    )
    scored = collect_records(
        score_documents(docs.withColumn("learn", F.col("doc_id") >= 0), "learn")
    )
    bits_per_byte = {row["doc_id"]: row["bits_per_byte"] for row in scored}
    assert bits_per_byte[-1] < 1.8 and min(bits_per_byte[-2], bits_per_byte[-3]) > 5


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = documents(spark, [(1, "some words"), (2, None)]).withColumn(
        "learn", F.lit(None).cast("boolean")
    )
    for row in collect_records(score_documents(docs, "learn")):
        assert (
            row["bits_per_byte"],
            row["n_known"],
            row["train_tokens"],
            row["base_score"],
        ) == (8, 0, 0, 0)
