"""Accuracy tests for language identification and toxicity classification on held-out text."""

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fadeaway.llm import queries
from fadeaway.llm.languages import estimate_shares, fit_languages, select_mixtures
from fadeaway.llm.toxicity import TrainingConfig, fit_toxicity, fit_ftrl
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import SYLLABLES, documents, generate_text

# Synthetic insults. The last two are toxic only when their words appear together.
INSULTS = ["grumblewort", "snarkpot", "wet blanket", "go {} away"]


def make_comments(seeds: range) -> list[tuple]:
    """Generate comments with an insult in every fourth one. The rest contain only its harmless words, spaced apart."""
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        words = generate_text(30, seed).split()
        insertions = [
            rng.choice(INSULTS).format(words[0]) if seed % 4 == 0 else "",
            "blanket",
            "wet",
            "away",
            "go",
        ]
        for position, insertion in zip(range(25, 0, -5), insertions):
            words.insert(position, insertion)
        rows.append((seed, " ".join(words)))
    return rows


def test_em_finds_maximum_likelihood_shares():
    likelihoods = np.random.default_rng(0).random((60, 2)) ** 6 * [1, 0.6]
    grid = np.linspace(0, 1, 1001)
    grid_log_likelihoods = np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0)
    shares, log_likelihoods = estimate_shares(likelihoods, np.array([0, 60]))
    assert shares[0, 0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.005)
    assert log_likelihoods[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.001)


def test_em_converges_for_similar_languages_regardless_of_batching():
    rng = np.random.default_rng(1)
    similar = (1 + 0.3 * rng.random((400, 2))) * [1.01, 1]
    distinct = rng.random((30, 2)) * [1, 1e-9]
    grid = np.linspace(0, 1, 1001)
    shares, log_likelihoods = estimate_shares(
        np.vstack([distinct, similar]), np.array([0, 30, 30, 430])
    )
    assert log_likelihoods[2] == pytest.approx(
        np.log(similar @ [grid, 1 - grid]).sum(axis=0).max(), abs=0.05
    )
    for i, likelihoods in ((0, distinct), (2, similar)):
        np.testing.assert_array_equal(
            shares[i],
            estimate_shares(likelihoods, np.array([0, len(likelihoods)]))[0][0],
        )


@pytest.mark.parametrize(
    "phrases",
    [(40, 0, 0, 0), (0, 39, 1, 0), (0, 10, 0, 30), (15, 0, 12, 13), (9, 9, 9, 9)],
)
def test_mixture_selection_matches_exhaustive_search(phrases):
    lang_ids = np.repeat(np.arange(4), phrases)
    log_probs = np.random.default_rng(2).normal(8 * np.eye(4)[lang_ids])
    offsets = np.array([0, len(lang_ids)])

    def score_subset(subset: tuple[int, ...]) -> float:
        return estimate_shares(np.exp(log_probs[:, subset]), offsets)[1][0] - 3 * len(
            subset
        ) * math.log(len(lang_ids) + 2)

    best_subset = max(
        (subset for size in range(1, 5) for subset in combinations(range(4), size)),
        key=score_subset,
    )
    assert (
        tuple(np.flatnonzero(select_mixtures(log_probs, offsets, penalty=3)))
        == best_subset
    )


def test_identifies_languages_and_mixtures_in_held_out_text(spark):
    train_rows = [
        (seed, generate_text(100, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(20 if lang == "aa" else 4)
    ]
    model = fit_languages(
        documents(spark, [*train_rows, (1, None, "zz"), (2, "no label", None)])
    )
    expected = {
        generate_text(4 + seed % 50, seed, lang): {lang: 1}
        for lang in SYLLABLES
        for seed in range(100, 130)
    }
    expected[f"{generate_text(140, 1, 'bb')} {generate_text(60, 2, 'cc')}"] = {
        "bb": 0.7,
        "cc": 0.3,
    }
    expected[
        f"{generate_text(50, 1, 'aa')} {generate_text(100, 2, 'cc')} {generate_text(75, 3, 'bb')}"
    ] = {"cc": 0.44, "bb": 0.33, "aa": 0.22}
    expected[generate_text(80, 5, "bb").upper()] = {"bb": 1}
    expected |= {None: {}, "": {}, "12 + 3 ́": {}}
    docs_df = documents(spark, list(enumerate([*expected, "Совсем другое письмо"])))
    predictions = dict(collect_rows(docs_df.select("text", model.identify("text"))))
    assert model.languages == list(SYLLABLES)
    for text, shares in expected.items():
        assert {
            part["lang"]: part["share"] for part in predictions[text]["mixture"]
        } == pytest.approx(shares, abs=0.02)
        assert predictions[text]["lang"] == next(iter(shares), "und")
        assert predictions[text]["score"] == pytest.approx(
            max(shares.values(), default=0), abs=0.02
        )
    assert predictions["Совсем другое письмо"]["score"] < 0.5


def test_ftrl_matches_published_per_coordinate_update():
    rng = np.random.default_rng(0)
    config = TrainingConfig(alpha=0.5, beta=1, l1=0.4, l2=0.2, toxic_weight=1, epochs=1)
    active_features = [np.flatnonzero(rng.random(12) < 0.3) for _ in range(80)]
    examples = [
        (features, np.minimum(2 * rng.random(len(features)), 1))
        for features in active_features
    ]
    labels = np.array([int(3 in features) for features in active_features])
    z, n = [0.0] * 13, [0.0] * 13

    def compute_weight(i):
        l1 = 0 if i == 12 else 0.4
        return (
            0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
        )

    for example_index in np.random.default_rng(0).permutation(80):
        values = dict(zip(*examples[example_index])) | {12: 1}
        weights = {i: compute_weight(i) for i in values}
        error = (
            1 / (1 + math.exp(-sum(weights[i] * values[i] for i in values)))
            - labels[example_index]
        )
        for i, weight in weights.items():
            gradient = error * values[i]
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weight
            )
            n[i] += gradient**2
    np.testing.assert_allclose(
        fit_ftrl(examples, labels, 12, config),
        [*map(compute_weight, range(13))],
        atol=1e-9,
    )


def test_toxicity_model_is_accurate_sparse_and_independent_of_row_order(spark):
    train_df = documents(spark, make_comments(range(1500))).withColumn(
        "toxic", F.col("doc_id") % 4 == 0
    )
    model = fit_toxicity(train_df)
    scores = collect_rows(
        documents(spark, make_comments(range(5000, 5400))).select(
            "doc_id", model.score("text")
        )
    )
    assert (
        np.mean([(score >= 0.5) == (doc_id % 4 == 0) for doc_id, score in scores])
        > 0.99
    )
    assert len(model.weights.value[0]) < 200
    reordered_model = fit_toxicity(train_df.union(train_df).orderBy("text"))
    np.testing.assert_array_equal(reordered_model.weights.value, model.weights.value)


def test_learns_rare_toxic_words_regardless_of_partition_count(spark, setting):
    def make_rows(seeds):
        insults = {
            seed: f"{zlib.crc32(bytes([seed // 4 % 50])):x}"
            for seed in seeds
            if seed % 4 == 0
        }
        return [
            (
                seed,
                f"{generate_text(15, seed)} {insults.get(seed, '')} {generate_text(15, -seed - 10**6)}",
            )
            for seed in seeds
        ]

    train_df = documents(spark, make_rows(range(4000))).withColumn(
        "toxic", F.col("doc_id") % 4 == 0
    )
    model = fit_toxicity(train_df)
    predictions = collect_rows(
        documents(spark, make_rows(range(8000, 8800))).select(
            "doc_id", model.score("text") >= 0.5
        )
    )
    assert (
        np.mean([is_toxic == (doc_id % 4 == 0) for doc_id, is_toxic in predictions])
        > 0.99
    )
    with setting("spark.sql.shuffle.partitions", "22"), setting(
        "spark.sql.adaptive.enabled", "false"
    ):
        np.testing.assert_array_equal(
            fit_toxicity(train_df).weights.value, model.weights.value
        )


def test_held_out_labels_and_languages_do_not_leak_into_predictions(
    spark, write_corpus
):
    def build_corpus(mislabel: bool) -> str:
        rows, labels = [], []
        for doc_id, text in make_comments(range(300)):
            id_hash = zlib.crc32(str(doc_id).encode())
            lang = "bb" if doc_id % 3 else "aa"
            rows.append(
                (
                    doc_id,
                    f"{text} {generate_text(60, doc_id, lang)}",
                    "cc" if mislabel and id_hash % 4 == 2 else lang,
                )
            )
            labels.append(
                (doc_id, int((doc_id % 4 == 0) != (mislabel and id_hash % 5 == 0)))
            )
        return write_corpus(rows, labels=labels)

    clean_dir = build_corpus(False)
    mislabeled_dir = build_corpus(True)
    for job in (queries.toxicity_scores, queries.document_languages):
        assert_same_rows(job(spark, mislabeled_dir), job(spark, clean_dir))


def test_flags_long_text_for_abusive_passage_but_not_isolated_word(spark):
    model = fit_toxicity(
        documents(spark, make_comments(range(600))).withColumn(
            "toxic", F.col("doc_id") % 4 == 0
        )
    )
    prefix = generate_text(20_000, 7001)
    suffix = generate_text(9_000, 7002)
    abusive_passage = " ".join(
        f"{generate_text(9, seed)} {INSULTS[seed % 2]}" for seed in range(12)
    )
    toxic_texts = [
        f"{abusive_passage} {prefix}",
        f"{prefix} {abusive_passage} {suffix}",
        f"{prefix} {abusive_passage}",
    ]
    clean_texts = [None, prefix, "", f"{prefix} {INSULTS[0]} {suffix}", "..."]
    docs_df = documents(
        spark, list(enumerate([*clean_texts, *toxic_texts, None]))
    ).coalesce(1)
    predictions = dict(collect_rows(docs_df.select("text", model.score("text") >= 0.5)))
    assert predictions == dict.fromkeys(toxic_texts, True) | dict.fromkeys(
        clean_texts, False
    )


def test_no_labeled_examples_yields_zero_toxicity_and_undetermined_language(spark):
    docs_df = documents(spark, [(1, "some text", None)]).withColumn(
        "toxic", F.lit(None)
    )
    actual_df = docs_df.select(
        fit_toxicity(docs_df).score("text"),
        fit_languages(docs_df).identify("text")["lang"],
    )
    assert collect_rows(actual_df) == [(0.0, "und")]
