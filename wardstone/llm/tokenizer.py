"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardstone.llm.batches import slice_bytes, sizes_to_offsets, to_bytes_and_offsets

DEFAULT_FILE = "byte_bpe_50k.json"
CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 128
TEXTS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        "utf-8"
    )


class Encoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges a visible character with the following space, so texts
    are split at those boundaries and each distinct word is encoded once rather than per occurrence.
    All other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and per-text offsets."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, text_offsets = to_bytes_and_offsets(texts)
        is_word_start = _word_starts(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = slice_bytes(data, word_offsets).dictionary_encode()
        ids, offsets = to_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words, caching the first ``CACHED_WORDS`` seen."""
        word_idx = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(uncached_words))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(uncached_words)])
        self._known = pa.concat_arrays([self._known, uncached_words])[:CACHED_WORDS]
        self._known_ids = ids[:CACHED_WORDS]
        return ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, offsets = to_bytes_and_offsets(words)
        is_split = ~_word_starts(data)[offsets]
        is_split[::WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            slice_bytes(data, offsets[is_split]).view(pa.large_string())
        )
        return slice_bytes(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, sizes = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), "<u4"))
            sizes.extend(map(len, ids))
        return np.concatenate(id_chunks), sizes_to_offsets(np.array(sizes, np.int64))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 byte offsets where a space follows a visible character.

    Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    """
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == 32) & (data[:-1] > 32)
    is_word_start[2:-1] &= data[:-2] != 0xC2
    is_word_start[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_word_start


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer isn't plain byte-level."""
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    is_plain_byte_level = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            token.content.isascii()
            and not (
                " " in token.content
                or token.lstrip
                or token.rstrip
                or token.single_word
            )
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes
