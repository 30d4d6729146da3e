"""Per-document text statistics for quality filtering."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from fadeaway.llm.arrays import (
    GOLDEN_GAMMA,
    byte_lengths,
    get_binary_buffers,
    list_sums,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from fadeaway.llm.frames import map_texts
from fadeaway.llm.words import Words, shingles, split_words

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3
_RESULT_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    offsets = line_lists.offsets.to_numpy()
    codes = lines.indices.to_numpy()
    is_nonblank = byte_lengths(pc.ascii_trim_whitespace(lines.dictionary)) > 0
    is_duplicate = pd.Index(
        offsets_to_parent_indices(offsets) * len(lines.dictionary) + codes
    ).duplicated()
    return list_sums(is_duplicate & is_nonblank[codes], offsets)


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_hashes, offsets = shingles(
        mix64(words.codes.astype(np.uint64) + GOLDEN_GAMMA),
        words.offsets,
        range(_WINDOW_WORDS),
    )
    is_repeated = pd.Index(
        ngram_hashes + offsets_to_parent_indices(offsets).astype(np.uint64)
    ).duplicated(keep=False)
    starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[is_repeated]
    in_repeated_ngram = np.zeros(len(words.codes), bool)
    for position in range(_WINDOW_WORDS):
        in_repeated_ngram[starts + position] = True
    return list_sums(in_repeated_ngram, words.offsets)


def _compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    vocab_bytes, vocab_offsets = get_binary_buffers(words.vocabulary)
    symbol_counts = list_sums(np.isin(vocab_bytes, list(_SYMBOLS)), vocab_offsets)
    return to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=list_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        ),
        n_symbols=list_sums(symbol_counts[words.codes], words.offsets),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all 0 for null or empty text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    """
    return map_texts(text, _compute_batch_statistics, _RESULT_SCHEMA)
