"""Encode texts with a pretrained tokenizer, batching by byte size.

Texts are split at safe boundaries that no token spans, so tokenizer memory usage depends on the longest word
rather than the length of the text. Each worker caches encoded segments and tokenizes only cache misses.
"""

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from fadeaway.llm.arrays import (
    slice_by_size,
    to_binary_array,
    byte_lengths,
    get_binary_buffers,
    list_sums,
    lengths_to_offsets,
)
from fadeaway.llm.frames import share

TOKEN_DTYPE = np.dtype("<u4")
TEXT_BATCH_BYTES = 2 * 2**20
_ENCODE_BATCH_BYTES = 2**14
_MEMORY_BYTES = 32 * 2**20
_SEGMENT_CACHE_SCHEMA = pa.schema({"segment": pa.string(), "ids": pa.binary()})
# Pre-tokenization pattern applied before the BPE merges of a tiktoken rank file.
_RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A set of separators is used only if splitting this text on them leaves its token ids unchanged.
_PROBE_TEXT = " It's one of the  best,\nis it? Yes!! e.g., a.b in a café.\n\n 12 345\r\nx = (y) \n\tZ ▁ 日本 語 . . end "

_Encode = Callable[[list[str]], list[list[int]]]


def _load_tokenizer(suffix: str, model: bytes) -> tuple[_Encode, str]:
    """Return a batch encode function and the prefix that the tokenizer implicitly prepends to each text."""
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: processor.encode(texts, num_threads=1), " "
    if suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return (
            lambda texts: [
                result.ids
                for result in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ],
            "",
        )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, model.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: [encoding.encode_ordinary(text) for text in texts], ""


def split_at_safe_boundaries(
    texts: pa.Array, separators: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments. Return the flattened segments and each text's offsets into them.

    A segment starts at a separator: whitespace after a visible character, or punctuation after a letter.
    """
    data, offsets = get_binary_buffers(texts)
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    positions = np.flatnonzero(is_separator[data[1:]]) + 1
    prev_bytes = data[positions - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] > 0x20, (prev_bytes | 0x20) - ord("a") < 26, prev_bytes > 0x20
    )
    # Don't split after characters with these UTF-8 lead bytes: they include non-ASCII spaces and SentencePiece's word marker.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero((data >= 0xE1) & (data <= 0xE3)) + 3] = False
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).cast(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class Encoder:
    """A tokenizer serialized as the bytes of its model file. It never adds special tokens, truncates or pads."""

    def __init__(self, path: str):
        self._suffix = Path(path).suffix
        if self._suffix not in (".model", ".json", ".tiktoken"):
            raise ValueError(f"{path} is not a .model, .json or .tiktoken file.")
        self._model = Path(path).read_bytes()
        self._encode = None
        self._prefix = ""
        self._separators = b""
        self._known: list[pa.RecordBatch] = []

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, offsets = self._split(texts)
        byte_sizes = [
            byte_lengths(ids)[codes] for ids, codes in self._look_up(segments)
        ]
        return (
            list_sums(np.concatenate([np.empty(0, np.int32), *byte_sizes]), offsets)
            // TOKEN_DTYPE.itemsize
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them."""
        segments, offsets = self._split(texts)
        encoded = pa.chunked_array(
            [ids.take(codes) for ids, codes in self._look_up(segments)], pa.binary()
        )
        data, byte_offsets = get_binary_buffers(encoded.combine_chunks())
        return data.view(TOKEN_DTYPE), byte_offsets[offsets] // TOKEN_DTYPE.itemsize

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if self._encode is None:
            self._encode, self._prefix = _load_tokenizer(self._suffix, self._model)
            self._separators = next(
                filter(self._is_safe, (b" \n.,!?", b" \n", b" ")), b""
            )
        if self._prefix:
            texts = pc.if_else(
                byte_lengths(texts) > 0,
                pc.binary_replace_slice(texts, 0, 0, self._prefix),
                texts,
            )
        return split_at_safe_boundaries(texts, self._separators)

    def _is_safe(self, separators: bytes) -> bool:
        segments, _ = split_at_safe_boundaries(
            pa.array([self._prefix + _PROBE_TEXT]), separators
        )
        return (
            list(chain(*self._encode_segments(segments.to_pylist())))
            == self._encode([_PROBE_TEXT])[0]
        )

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        return self._encode(
            [segment.removeprefix(self._prefix) for segment in segments]
        )

    def _look_up(self, segments: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each batch, yield the packed token ids of its distinct segments and each segment's index into them."""
        for batch in slice_by_size(byte_lengths(segments), TEXT_BATCH_BYTES):
            dict_encoded = segments[batch].dictionary_encode()
            cache = pa.Table.from_batches(self._known, _SEGMENT_CACHE_SCHEMA)
            hit_indices = pc.index_in(cache["segment"], dict_encoded.dictionary)
            cache_hits = cache.filter(hit_indices.is_valid()).to_batches()
            hit_indices = hit_indices.drop_null().to_numpy()
            miss_indices = np.flatnonzero(
                np.bincount(hit_indices, minlength=len(dict_encoded.dictionary)) == 0
            )
            new_entries = self._learn(dict_encoded.dictionary.take(miss_indices))
            # When the cache is full, evict everything except this batch's segments, which include the frequent ones.
            self._known = [
                *(self._known if cache.nbytes < _MEMORY_BYTES else cache_hits),
                new_entries,
            ]
            ids = pa.concat_batches([*cache_hits, new_entries])["ids"]
            yield ids, np.argsort(np.concatenate([hit_indices, miss_indices]))[
                dict_encoded.indices.to_numpy()
            ]

    def _learn(self, segments: pa.Array) -> pa.RecordBatch:
        packed = [pa.array([], pa.binary())]
        for batch in slice_by_size(byte_lengths(segments), _ENCODE_BATCH_BYTES):
            encoded = self._encode_segments(
                segments[batch].to_numpy(zero_copy_only=False).tolist()
            )
            ids = np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE)
            packed.append(
                to_binary_array(
                    ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
                )
            )
        return pa.record_batch(
            [segments, pa.concat_arrays(packed)], schema=_SEGMENT_CACHE_SCHEMA
        )


def broadcast_tokenizer(spark: SparkSession, tokenizer: str) -> Broadcast:
    """Broadcast a tokenizer to the executors. A bare file name is resolved relative to ``TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(tokenizer) else os.environ.get("TOKENIZER_DIR", "")
    return share(spark, Encoder(os.path.join(base_dir, tokenizer)))
