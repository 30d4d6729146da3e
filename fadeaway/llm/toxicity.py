"""Toxicity classifier: logistic regression on hashed n-grams, trained with FTRL-Proximal (McMahan et al., 2013).

Feature extraction dominates the cost and is distributed: Spark counts features by label across the training sample
and selects the discriminative ones that occur in multiple toxic examples. The resulting vectors are sparse enough for
a single online learner, so the model does not depend on partitioning. L1 regularization leaves few nonzero weights,
so they are broadcast and scoring needs no shuffle.

Feature values are length-normalized term frequencies, so an isolated word does not flag a long text. A text's odds are
the mean of its passages' odds, so one toxic passage dominates the score but the passage count alone does not raise it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.arrays import (
    find_matching_indices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_struct_array,
)
from fadeaway.llm.frames import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    map_texts,
    rebatch,
    release_memory,
    scratch_tables,
)
from fadeaway.llm.words import Words, split_normalized_words, shingles

# Relative word positions for each feature type: unigrams, bigrams, trigrams and skip-bigrams.
_NGRAM_PATTERNS = ((0,), (0, 1), (0, 1, 2), (0, 2))
# Word prefixes of these lengths serve as stem features, so the model generalizes across inflections.
_STEM_LENGTHS = (4, 6)
# A feature value saturates at 1 when the feature occurs at least once per this many words.
_DENSE_WORDS = 100
_PASSAGE_WORDS = 500
_FEATURE_BITS = 32
# Leading hash bits used to prefilter model features and the much larger set of candidate features to count.
_PREFILTER_BITS = 20
_COUNTING_PREFILTER_BITS = 24
_BIAS_FEATURE = -1
_SPARSE_VECTOR_SCHEMA = "array<struct<number int, value float>>"
_WEIGHTS_SCHEMA = "feature long, weight double"
_MAX_WEIGHTS = 4_000_000
# A feature is discriminative if its mean value in one class is at least this multiple of its mean in the other.
_CONTRAST = 2
# Values are quantized to multiples of this step so that sums do not depend on row order.
_VALUE_STEP = 2**-20

# A sparse vector of feature indices and values.
Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``alpha`` and ``beta`` set per-coordinate learning rates; ``l1`` is the L1 penalty per epoch.

    ``toxic_weight`` is the class weight of toxic examples relative to clean ones.
    Inputs with more than ``max_examples`` labelled rows are downsampled to about that size by text hash.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.7
    l2: float = 0.0
    toxic_weight: float = 2.0
    epochs: int = 8
    max_examples: int = 100_000


def _hash_stems(words: Words, stem_length: int) -> np.ndarray:
    """Hash each word's first ``stem_length`` characters. A stem hashes differently from an identical full word."""
    return (
        replace(
            words, vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length)
        ).hashes()
        + stem_length
    )


def _extract_features(
    words: Words, bounds: np.ndarray, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return passage indices, feature hashes and values for the passages delimited by ``bounds``, in sorted order.

    A feature belongs to the passage it starts in. ``prefilter``, if given, filters features by their leading hash bits.
    """
    hashes = words.hashes()
    lengths = np.diff(bounds)
    pairs = []
    stems = ((_hash_stems(words, stem_length), (0,)) for stem_length in _STEM_LENGTHS)
    for term_hashes, positions in chain(
        ((hashes, positions) for positions in _NGRAM_PATTERNS), stems
    ):
        ngram_hashes, offsets = shingles(term_hashes, words.offsets, positions)
        features = (ngram_hashes >> (64 - _FEATURE_BITS)).view(np.int64)
        selection = (
            slice(None)
            if prefilter is None
            else prefilter[features * len(prefilter) >> _FEATURE_BITS]
        )
        starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[selection]
        pairs.append(
            np.searchsorted(bounds[1:], starts, "right") << _FEATURE_BITS
            | features[selection]
        )
    pairs = np.sort(np.concatenate(pairs))
    runs = run_offsets(pairs)
    passage_indices, feature_hashes = np.divmod(pairs[runs[:-1]], 2**_FEATURE_BITS)
    return (
        passage_indices,
        feature_hashes.astype(np.uint32),
        np.minimum(np.diff(runs) * _DENSE_WORDS / lengths[passage_indices], 1),
    )


def _split_passages(
    offsets: np.ndarray, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into one or more passages of up to ``max_words``. Return bounds and per-text offsets."""
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // max_words), 1)
    relative_starts = (
        concat_ranges(np.zeros_like(counts), counts)
        * lengths.repeat(counts)
        // counts.repeat(counts)
    )
    return np.append(
        offsets[:-1].repeat(counts) + relative_starts, offsets[-1]
    ), lengths_to_offsets(counts)


def _sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_ftrl(
    examples: list[Example],
    labels: np.ndarray,
    num_features: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Train with FTRL-Proximal and return ``num_features`` weights followed by the bias, which has no L1 penalty."""
    z = np.zeros(num_features + 1)
    squared_grad_sums = np.zeros(num_features + 1)

    def compute_weights(
        z_values: np.ndarray, grad_norms: np.ndarray, l1: float
    ) -> np.ndarray:
        thresholded = np.clip(z_values, -l1, l1) - z_values
        thresholded[-1] = -z_values[-1]
        return thresholded / ((config.beta + grad_norms) / config.alpha + config.l2)

    for epoch in range(config.epochs):
        for index in np.random.default_rng(epoch).permutation(len(examples)):
            active, values = map(np.append, examples[index], (num_features, 1))
            active_z = z[active]
            active_sums = squared_grad_sums[active]
            grad_norms = np.sqrt(active_sums)
            weights = compute_weights(active_z, grad_norms, config.l1 * (epoch + 1))
            margin = (weights * values).sum()
            gradient = (
                (_sigmoid(margin) - labels[index])
                / (1 if labels[index] else config.toxic_weight)
                * values
            )
            squared_grad_sums[active] = active_sums = active_sums + gradient**2
            z[active] = (
                active_z
                + gradient
                - (np.sqrt(active_sums) - grad_norms) / config.alpha * weights
            )
    return compute_weights(z, np.sqrt(squared_grad_sums), config.l1 * config.epochs)


def _build_prefilter(features: np.ndarray) -> np.ndarray:
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[features >> (_FEATURE_BITS - _PREFILTER_BITS)] = True
    return prefilter


def _count_features(
    examples: DataFrame, packed_prefilter: Broadcast | None = None
) -> DataFrame:
    """Return each feature's ``support`` (toxic example count) and value sums over ``toxic`` and ``clean`` examples."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefilter = packed_prefilter and np.unpackbits(
            packed_prefilter.value.view(np.uint8), bitorder="little"
        ).view(bool)
        for batch in rebatch(batches, "text", BATCH_BYTES):
            words = split_normalized_words(batch["text"])
            text_indices, features, values = _extract_features(
                words, words.offsets, prefilter
            )
            (unique_features, inverse), labels = (
                np.unique(features, return_inverse=True),
                batch["label"].to_numpy()[text_indices],
            )
            quantized = np.ceil(values / _VALUE_STEP)
            sums = (
                np.bincount(inverse, weights)
                for weights in (labels, quantized * labels, quantized * (1 - labels))
            )
            yield pa.record_batch(
                [array.astype(np.int64) for array in (unique_features, *sums)],
                names=column_names,
            )
        release_memory()

    column_names = ["feature", "support", "toxic", "clean"]
    partial_counts = examples.select("text", "label").mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in column_names)
    )
    totals = ((F.sum(name) * _VALUE_STEP).alias(name) for name in ("toxic", "clean"))
    return partial_counts.groupBy("feature").agg(
        F.sum("support").alias("support"), *totals
    )


def _select_features(sample: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the sorted hashes of discriminative features with enough support.

    A feature seen in only one example would overfit, and one whose toxic values sum to at most ``l1`` cannot overcome
    the L1 penalty. Both checks use only toxic examples, so those features can be pruned before counting clean examples.
    """
    support_predicate = f"support > 1 AND toxic > {config.l1}D"
    candidates = _count_features(sample.filter("label = 1")).filter(support_predicate)
    bit_index = f"shiftright(feature, {_FEATURE_BITS - _COUNTING_PREFILTER_BITS})"
    bitmasks = (
        candidates.groupBy(F.expr(f"{bit_index} DIV 64"))
        .agg(F.expr(f"bit_or(shiftleft(1L, int({bit_index} % 64)))"))
        .toArrow()
    )
    prefilter = np.zeros(2**_COUNTING_PREFILTER_BITS // 64, "<i8")
    prefilter[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()

    num_toxic, num_clean = sample.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    scaled_means = f"toxic * {num_clean}, clean * {num_toxic}"
    counts = _count_features(
        sample, sample.sparkSession.sparkContext.broadcast(prefilter)
    )
    discriminative = counts.filter(
        f"{support_predicate} AND greatest({scaled_means}) >= {_CONTRAST} * least({scaled_means})"
    )
    features = (
        discriminative.select("feature")
        .limit(_MAX_WEIGHTS + 1)
        .toArrow()["feature"]
        .to_numpy()
    )
    if len(features) > _MAX_WEIGHTS:
        raise ValueError(f"The model could have over {_MAX_WEIGHTS} weights; raise l1.")
    return np.sort(features).astype(np.uint32)


def _vectorize_texts(texts: pa.Array, selected_features: np.ndarray) -> pa.Array:
    """Convert each text to a sparse vector indexed by position in ``selected_features``."""
    words = split_normalized_words(texts)
    text_indices, features, values = _extract_features(
        words, words.offsets, _build_prefilter(selected_features)
    )
    matches, feature_indices = find_matching_indices(selected_features, features)
    entries = to_struct_array(
        number=feature_indices.astype(np.int32),
        value=values[matches].astype(np.float32),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[matches], np.arange(len(texts) + 1)), entries
    )


def _learn(
    rows: pa.Table, selected_features: np.ndarray, config: TrainingConfig
) -> pa.Table:
    rows = rows.sort_by([("draw", "ascending"), ("label", "ascending")])
    vectors = rows["entries"].combine_chunks()
    split_points = vectors.value_lengths().to_numpy().cumsum()[:-1]
    examples = list(
        zip(
            *(
                np.split(field.to_numpy(), split_points)
                for field in vectors.flatten().flatten()
            )
        )
    )
    weights = fit_ftrl(
        examples, rows["label"].to_numpy(), len(selected_features), config
    )
    nonzero = np.flatnonzero(weights)
    return pa.table(
        {
            "feature": np.append(selected_features.astype(np.int64), _BIAS_FEATURE)[
                nonzero
            ],
            "weight": weights[nonzero],
        }
    )


def _score_texts(
    texts: pa.Array,
    features: np.ndarray,
    weights: np.ndarray,
    bias: float,
    passage_words: int,
) -> pa.Array:
    words = split_normalized_words(texts)
    prefilter = _build_prefilter(features)
    bounds, offsets = _split_passages(words.offsets, passage_words)
    passage_indices, passage_features, values = _extract_features(
        words, bounds, prefilter
    )
    matches, feature_indices = find_matching_indices(features, passage_features)
    margins = bias + np.bincount(
        passage_indices[matches],
        weights[feature_indices] * values[matches],
        len(bounds) - 1,
    )
    return pa.array(
        _sigmoid(
            np.logaddexp.reduceat(margins, offsets[:-1]) - np.log(np.diff(offsets))
        )
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the bias and a broadcast of the sorted feature hashes with their nonzero weights."""

    bias: float
    weights: Broadcast

    def score(self, text: Column | str, passage_words: int = _PASSAGE_WORDS) -> Column:
        """Return the probability that the text is toxic, aggregated over passages of at most ``passage_words`` words.

        Null or empty text is scored using only the bias.
        """
        bias, weights = self.bias, self.weights
        return map_texts(
            text,
            lambda texts: _score_texts(texts, *weights.value, bias, passage_words),
            "double",
        )


def fit_toxicity(
    examples: DataFrame,
    label_col: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on rows where ``label_col`` is 0 or 1. The result does not depend on row order or partitioning.

    Null text is treated as empty, and rows are deduplicated by text and label. With no examples, every text scores 0.
    """
    labelled = examples.filter(F.col(label_col).cast("int").isin(0, 1)).select(
        F.expr("make_valid_utf8(coalesce(text, '')) AS text"),
        F.col(label_col).cast("int").alias("label"),
    )
    fraction = config.max_examples / max(labelled.count(), 1)
    downsampled = labelled.withColumn("draw", F.xxhash64("text")).filter(
        F.col("draw") / 2.0**64 + 0.5 <= fraction
    )
    with scratch_tables("examples") as materialize:
        sample = materialize(downsampled.dropDuplicates(["draw", "label"]))
        limit_arrow_batch_size(sample.sparkSession)
        broadcast_features = sample.sparkSession.sparkContext.broadcast(
            _select_features(sample, config)
        )
        num_examples = sample.count()
        entries = map_texts(
            "text",
            lambda texts: _vectorize_texts(texts, broadcast_features.value),
            _SPARSE_VECTOR_SCHEMA,
        ).alias("entries")
        grouped = sample.select("draw", "label", entries).groupBy(F.lit(True))
        table = grouped.applyInArrow(
            lambda rows: _learn(rows, broadcast_features.value, config), _WEIGHTS_SCHEMA
        ).toArrow()
    features, weights = (
        column.to_numpy() for column in table.sort_by("feature").columns
    )
    is_text_feature = features != _BIAS_FEATURE
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(
        (features[is_text_feature].astype(np.uint32), weights[is_text_feature])
    )
    return ToxicityModel(
        float(weights[~is_text_feature].sum()) if num_examples else -math.inf,
        broadcast_weights,
    )
