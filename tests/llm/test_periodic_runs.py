"""Test detection of periodic word runs against a brute-force search over all periods, using synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fadeaway.llm import periodic_runs
from fadeaway.llm.periodic_runs import (
    RepetitionRule,
    find_runs_in_batch,
    find_runs,
    find_minimizers,
)
from tests.comparing import collect_records
from tests.llm.corpora import make_edge_case_rows, documents, generate_text


def find_runs_brute_force(
    words: list, rule: RepetitionRule = RepetitionRule()
) -> list[tuple[int, int, int]]:
    word_ids = np.unique([repr(word) for word in words], return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // rule.min_repeats + 1):
        breaks = np.concatenate(
            [
                [-1],
                np.flatnonzero(word_ids[period:] != word_ids[:-period]),
                [len(words) - period],
            ]
        )
        lengths = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(
            lengths >= max(rule.min_words, rule.min_repeats * period)
        ):
            span = words[breaks[i] + 1 :][: lengths[i]]
            if all(span[shift:] != span[:-shift] for shift in range(1, period)):
                runs.append((int(breaks[i]) + 1, len(span), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def listed(result: dict) -> list[tuple]:
    return [tuple(run.values()) for run in result["runs"]]


def nested_repeats(seed: int) -> list[str]:
    """Generate nested repeats over a small vocabulary, many within one word of the minimum run length."""
    rng, words = random.Random(seed), []
    while len(words) < 250:
        unit = words + rng.choices("abc", k=rng.randint(1, 40 if seed % 2 else 3))
        words = (unit * 6)[: len(unit) * rng.randint(1, 5) + rng.randint(-1, 1)]
        words = rng.choices("abc", k=rng.randint(0, 2)) + words
    return words


@pytest.mark.parametrize("scanned", [1, 4, 32])
@pytest.mark.parametrize(
    "rule", [RepetitionRule(), RepetitionRule(3, 1), RepetitionRule(5, 30)]
)
def test_runs_match_brute_force(rule, scanned, monkeypatch):
    monkeypatch.setattr(periodic_runs, "_SCANNED_PERIODS", scanned)
    fibonacci = ["a", "ab"]
    thue_morse = [str(i.bit_count() % 2) for i in range(512)]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *map(nested_repeats, range(120)),
        [],
        list(fibonacci[-1]),
        thue_morse * 4,
        ["a"] * 5,
        ["a"] * 700,
    ]
    results = find_runs_in_batch(
        pa.array(map(" ".join, texts)), rule, keep_spacing=False
    ).to_pylist()
    for words, result in zip(texts, results, strict=True):
        assert listed(result) == find_runs_brute_force(words, rule)
        assert result["collapsed"] == " ".join(
            remove_repeated_words(words, listed(result))
        )


@pytest.mark.parametrize("window", [1, 5, 16])
def test_minimizers_select_leftmost_minimum_per_window(window):
    hashes = np.random.default_rng(window).integers(9, size=200, dtype=np.uint64) << 32
    expected = {
        i + hashes[i : i + window].argmin() for i in range(len(hashes) - window + 1)
    }
    assert find_minimizers(hashes, window).tolist() == sorted(expected)


def test_detects_every_period_at_min_length_but_not_below():
    periods = range(2, 300)
    texts = [
        " ".join(str(i % period) for i in range(4 * period - trim))
        for period in periods
        for trim in (0, 1)
    ]
    actual = [
        listed(result)
        for result in find_runs_in_batch(
            pa.array(texts), RepetitionRule(), False
        ).to_pylist()
    ]
    assert actual == [
        runs for period in periods for runs in ([(0, 4 * period, period)], [])
    ]


def test_collapsing_runs_preserves_remaining_whitespace():
    texts = [
        " Start\n\nné ha\tné ha né ha\nné  ha né\r\nend ",
        "x x x",
        "x x x",
        "y y y y y y",
        " \n",
    ]
    collapsed = find_runs_in_batch(
        pa.array(texts), RepetitionRule(), keep_spacing=True
    ).field("collapsed")
    assert collapsed.to_pylist() == [
        " Start\n\nné ha\r\nend ",
        "x x x",
        "x x x",
        "y",
        " \n",
    ]


def test_searches_multi_megabyte_text_without_truncation(spark):
    unit = generate_text(120_000, 1)
    rows = [
        (1, f"{' '.join([unit] * 4)} STOP {'no ' * 500_000}"),
        *make_edge_case_rows()[:4],
    ]
    results = collect_records(
        documents(spark, rows)
        .select("doc_id", find_runs("text").alias("found"))
        .orderBy("doc_id")
    )
    assert listed(results[0]["found"]) == [(0, 480_000, 120_000), (480_001, 500_000, 1)]
    assert results[0]["found"]["collapsed"] == f"{unit} STOP no "
    assert [row["found"] for row in results[1:]] == [
        {"runs": [], "collapsed": row[1] or ""} for row in rows[1:]
    ]
