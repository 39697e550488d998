"""Vectorized text processing for the Arrow record batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Limits memory use, since intermediate arrays are about 20 times the size of the input text.
SLICE_BYTES = 6 << 20

WHITE_SPACE = " \t\n\v\f\r"
PUNCTUATION = "!\"'(),.:;?[]{}«»‘’“”…¡¿"


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and element offsets of non-null strings or binaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(values: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Return the bytes between consecutive boundaries as a zero-copy binary array."""
    offsets = pa.py_buffer(np.asarray(boundaries, np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into roughly equal slices of at most ``max_bytes`` of text plus one row."""
    max_bytes = max_bytes or SLICE_BYTES
    for batch in filter(len, batches):
        offsets = to_bytes_and_offsets(batch["text"])[1]
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // max_bytes + 1, endpoint=False
        )
        starts = np.unique([*np.searchsorted(offsets, target_offsets), len(batch)])
        yield from (batch[start:end] for start, end in zip(starts, starts[1:]))


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    ``forms`` is the dictionary of distinct words, including trailing whitespace. For each word,
    ``form`` is its dictionary index and ``starts`` is its byte offset within its text. ``offsets``
    marks the range of words that belongs to each text.
    """

    forms: pa.Array
    form: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = to_bytes_and_offsets(texts)
        in_word = np.append((data != 32) & ((data < 9) | (data > 13)), False)
        is_boundary = in_word & ~np.roll(in_word, 1)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = (
            slice_bytes(data, boundaries).view(pa.large_string()).dictionary_encode()
        )
        is_word = in_word[boundaries[:-1]]
        starts = boundaries[:-1][is_word]
        offsets = np.searchsorted(starts, text_offsets)
        starts -= np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[is_word], starts, offsets
        )

    def form_hashes(self) -> np.ndarray:
        """Hash each form to 64 bits after lowercasing and trimming whitespace and punctuation."""
        normalized = pc.utf8_trim(pc.utf8_lower(self.forms), WHITE_SPACE + PUNCTUATION)
        word_bytes = normalized.view(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def matching(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the words whose form contains a match for the regex."""
        matches = pc.match_substring_regex(self.forms, pattern)
        return matches.to_numpy(zero_copy_only=False)[self.form]
