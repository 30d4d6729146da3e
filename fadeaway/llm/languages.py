"""Language identification for texts that may mix languages (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte n-grams of words. A text is split into short phrases,
each assumed to be monolingual. Expectation-maximisation (EM) estimates each language's share of the phrases, and
languages are added to the mixture greedily while the log-likelihood gain exceeds a penalty. A final, uniform
distribution represents unknown languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.arrays import (
    slice_by_size,
    byte_lengths,
    get_binary_buffers,
    list_sums,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from fadeaway.llm.frames import BATCH_BYTES, limit_arrow_batch_size, map_texts
from fadeaway.llm.words import Words, split_normalized_words, shingles

UNDETERMINED = "und"
# Together with the bucket count, this caps the model size at 128 MB.
MAX_LANGUAGES = 512
_BUCKET_BITS = 16
_ORDERS = (2, 3, 4)
_PHRASE_WORDS = 5
# EM has converged for a text once its log likelihood cannot improve by more than this.
_EM_TOLERANCE = 0.05
# Interpolation weight of the mean distribution across languages, so that no n-gram has zero probability.
_SMOOTHING = 0.02
_RESULT_SCHEMA = (
    "lang string, score double, mixture array<struct<lang string, share double>>"
)


def _word_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash buckets and offsets of the space-padded words for each n-gram order."""
    data, offsets = get_binary_buffers(
        pc.binary_join_element_wise("", vocabulary.cast(pa.string()), "", " ")
    )
    data = data.astype(np.uint64)
    for order in _ORDERS:
        hashes, ngram_offsets = shingles(data, offsets, range(order))
        yield (hashes >> (64 - _BUCKET_BITS)).astype(np.intp), ngram_offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams and yield the nonzero cells of the language-by-bucket matrix."""
    counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
    for batch in batches:
        labels = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        ).to_numpy()
        for lang_idx in np.unique(labels).tolist():
            texts = batch["text"].filter(labels == lang_idx)
            for chunk in slice_by_size(byte_lengths(texts), BATCH_BYTES):
                words = split_normalized_words(texts[chunk], digits=False)
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for buckets, offsets in _word_ngrams(words.vocabulary):
                    np.add.at(
                        counts,
                        (lang_idx << _BUCKET_BITS) + buckets,
                        np.repeat(word_counts, np.diff(offsets)),
                    )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _phrase_likelihoods(
    words: Words, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood of each phrase in each language, and the phrase offsets of each text."""
    word_scores = sum(
        list_sums(log_probabilities.take(buckets, 0), offsets)
        for buckets, offsets in _word_ngrams(words.vocabulary)
    )
    phrase_offsets = lengths_to_offsets(-(-np.diff(words.offsets) // _PHRASE_WORDS))
    text_idx = offsets_to_parent_indices(phrase_offsets)
    starts = (
        words.offsets[text_idx]
        + (np.arange(len(text_idx)) - phrase_offsets[text_idx]) * _PHRASE_WORDS
    )
    # All n-gram orders cover the same letters, so average their log likelihoods instead of summing them.
    return (
        list_sums(word_scores.take(words.codes, 0), np.append(starts, len(words.codes)))
        / len(_ORDERS),
        phrase_offsets,
    )


def estimate_shares(
    likelihoods: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's EM-estimated language shares, one per column, and its log likelihood under that mixture.

    Convergence is checked per text. If an iteration multiplies no share by more than ``1 + x``, the log likelihood
    is within ``x`` per phrase of the optimum (Lindsay, 1983).
    """
    counts = np.diff(offsets)
    shares = np.full((len(counts), likelihoods.shape[1]), 1 / likelihoods.shape[1])
    active = np.flatnonzero(counts)
    active_likelihoods = likelihoods
    while len(active):
        prev_shares = shares[active]
        n_phrases = counts[active]
        posteriors = active_likelihoods * np.repeat(prev_shares, n_phrases, axis=0)
        posteriors /= np.einsum("ij->i", posteriors)[:, None]
        expected_counts = list_sums(posteriors, lengths_to_offsets(n_phrases))
        shares[active] = expected_counts / n_phrases[:, None]
        unconverged = (
            expected_counts > prev_shares * (n_phrases[:, None] + _EM_TOLERANCE)
        ).any(axis=1)
        active = active[unconverged]
        active_likelihoods = active_likelihoods.compress(
            np.repeat(unconverged, n_phrases), axis=0
        )
    mixture_likelihoods = np.einsum(
        "ij,ij->i", likelihoods, np.repeat(shares, counts, axis=0)
    )
    return shares, list_sums(np.log(mixture_likelihoods), offsets)


def select_mixtures(
    log_likelihoods: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Select each text's languages by penalised likelihood and return their shares, with 0 for all others."""
    counts = np.diff(offsets)
    log_ratios = np.maximum(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), np.log(1e-30)
    )
    likelihoods = np.exp(log_ratios)
    ranking = np.argsort(
        -estimate_shares(likelihoods, offsets)[0], axis=1, kind="stable"
    )
    active = np.arange(len(counts))
    mixtures = np.zeros(ranking.shape)
    mixtures[active, ranking[:, 0]] = 1
    scores = list_sums(log_ratios, offsets)[active, ranking[:, 0]]
    for size in range(2, ranking.shape[1] + 1):
        candidates = ranking[active, :size]
        n_phrases = counts[active]
        candidate_likelihoods = likelihoods[
            concat_ranges(offsets[active], n_phrases)[:, None],
            np.repeat(candidates, n_phrases, axis=0),
        ]
        shares, new_scores = estimate_shares(
            candidate_likelihoods, lengths_to_offsets(n_phrases)
        )
        improved = new_scores - scores > penalty * np.log(n_phrases + 2)
        active = active[improved]
        scores = new_scores[improved]
        if not len(active):
            break
        mixtures[active[:, None], candidates[improved]] = shares[improved]
    return mixtures


def _detect_languages(
    texts: pa.Array, languages: list[str], log_probabilities: np.ndarray, penalty: float
) -> pa.Array:
    log_likelihoods, offsets = _phrase_likelihoods(
        split_normalized_words(texts, digits=False), log_probabilities
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    mixtures = select_mixtures(log_likelihoods, offsets, penalty)
    text_scores = list_sums(log_likelihoods, offsets)
    main_share = mixtures[:, :-1].max(axis=1) * has_letter
    main_idx = np.where(
        main_share > 0,
        mixtures[:, :-1].argmax(axis=1),
        text_scores[:, :-1].argmax(axis=1),
    )
    odds = np.exp(
        np.minimum(
            text_scores - np.take_along_axis(text_scores, main_idx[:, None], 1), 0
        )
    )
    confidence = 1 / (1 + np.where(mixtures == 0, odds, 0).sum(axis=1))
    mixtures *= has_letter[:, None]
    text_idx, lang_idx = np.nonzero(mixtures)
    order = np.lexsort((-mixtures[text_idx, lang_idx], text_idx))
    labels = pa.array([*languages, UNDETERMINED])
    components = to_struct_array(
        lang=labels.take(lang_idx[order]), share=mixtures[text_idx, lang_idx][order]
    )
    return to_struct_array(
        lang=labels.take(np.where(has_letter, main_idx, len(languages))),
        score=np.minimum(main_share * confidence, 1),
        mixture=pa.ListArray.from_arrays(
            lengths_to_offsets(np.count_nonzero(mixtures, axis=1)), components
        ),
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier holding the labels and per-language log probabilities of the n-gram buckets."""

    languages: list[str]
    log_probabilities: Broadcast

    def identify(self, text: Column | str, penalty: float = 3.0) -> Column:
        """Return a struct of the main ``lang``, a ``score`` from 0 to 1, and the ``mixture`` by descending share.

        The score is the main language's share times its probability relative to the unselected languages, so it is
        low for mixed texts and for unseen scripts, which the mixture lists as ``und``. Each additional language
        must improve the log likelihood by ``penalty`` times the logarithm of the text's length. Ties go to the
        language that sorts first. Texts that are null or have no letters return ``und`` with score 0, as do all
        texts if the model is empty.
        """
        languages = self.languages
        table = self.log_probabilities
        if not languages:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
                f"struct<{_RESULT_SCHEMA}>"
            )
        batch_bytes = BATCH_BYTES // -(-len(languages) // 4)
        return map_texts(
            text,
            lambda texts: _detect_languages(texts, languages, table.value, penalty),
            _RESULT_SCHEMA,
            batch_bytes,
        )


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with non-null ``text`` and ``lang``, including duplicates."""
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "make_valid_utf8(text) AS text"
    )
    labels = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values.")
    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = labelled.fillna({"text": ""}).mapInArrow(
        lambda batches: _count_ngrams(batches, labels), "cell long, count long"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(labels), 2**_BUCKET_BITS), np.float32)
    counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    observed = np.flatnonzero(counts.any(axis=1))
    lang_probs = counts[observed] / counts[observed].sum(axis=1, keepdims=True)
    background_probs = (lang_probs.sum(axis=0) + 2.0**-_BUCKET_BITS) / (
        len(observed) + 1
    )
    unknown_probs = np.full_like(background_probs, 2.0**-_BUCKET_BITS)
    table = np.log(
        np.column_stack(
            [
                *((1 - _SMOOTHING) * lang_probs + _SMOOTHING * background_probs),
                unknown_probs,
            ]
        )
    )
    return LanguageModel(
        [labels[i] for i in observed], docs.sparkSession.sparkContext.broadcast(table)
    )
