"""Split batches of text into dictionary-encoded words, so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fadeaway.llm.arrays import (
    GOLDEN_GAMMA,
    byte_lengths,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        return self.vocabulary_hashes()[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing them."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonempty = (byte_lengths(encoded.dictionary) > 0)[codes]
    return Words(
        encoded.dictionary,
        codes[is_nonempty],
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def split_normalized_words(
    texts: pa.Array, digits: bool = True, by_character: bool = False
) -> Words:
    """Split texts into runs of letters and, optionally, digits, applying NFKC normalization and case folding.

    With ``by_character``, each character of a script written without spaces is treated as a separate word.
    """
    raw_words = split_words(texts)
    normalized = pc.utf8_lower(
        pc.utf8_upper(pc.utf8_normalize(raw_words.vocabulary, "NFKC"))
    )
    if by_character:
        normalized = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    separators = r"[^\pL\pM\pN]+" if digits else r"[^\pL\pM]+"
    parts = split_words(
        pc.replace_substring_regex(
            pc.replace_substring(normalized, "ß", "ss"), separators, " "
        )
    )
    counts = np.diff(parts.offsets)[raw_words.codes]
    codes = parts.codes[concat_ranges(parts.offsets[raw_words.codes], counts)]
    return Words(parts.vocabulary, codes, lengths_to_offsets(counts)[raw_words.offsets])


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, positions: range | tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. Shingles never cross text boundaries.

    ``positions`` holds the relative word positions: ``range(3)`` gives trigrams and ``(0, 2)`` gives skip-bigrams.
    """
    counts = np.maximum(np.diff(offsets) - positions[-1], 0)
    num_windows = max(len(hashes) - positions[-1], 0)
    combined = np.full(num_windows, positions[-1], np.uint64)
    for position in positions:
        combined *= GOLDEN_GAMMA
        combined += hashes[position : position + num_windows]
    return mix64(combined[concat_ranges(offsets[:-1], counts)]), lengths_to_offsets(
        counts
    )
