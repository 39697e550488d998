"""Arrow implementation of the line deduplication steps that process every word.

A line has about twenty prefix entries, most of them unique to that line. Entries are shuffled by
hash range, packed into one row per batch and range, which is much cheaper than one row per entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from wardstone.llm.batches import (
    slice_bytes,
    sizes_to_offsets,
    scramble,
    to_bytes_and_offsets,
    slice_batches,
)
from wardstone.llm.frames import materialize
from wardstone.llm.pair_join import BITMAP_COLUMNS, LONG_LINE

ENTRIES_PER_RANGE = 1 << 18

# Sort key layout: line index, token band, token hash. One sort orders the tokens of many lines.
_LINE_BITS, _BAND_BITS, _HASH_BITS = 10, 4, 50
_TOKEN_BITS = _BAND_BITS + _HASH_BITS
_SLICE_BYTES = 1 << 19
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Column indices of packed entries. The last column holds ``size << 32 | position << 1 | crowded``.
_PAIR, _LINE_ID, _DETAILS = range(3)
_SHARED_ENTRIES_SCHEMA = (
    "pair long, line_id long, size int, position int, crowded boolean"
)


def count_words_by_slot(documents: DataFrame, num_slots: int) -> DataFrame:
    """Return the word ``count`` of ``text`` per hash ``slot``. ``num_slots`` must be a power of two."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            np.add.at(
                counts, _hash_words(batch["text"])[0].view(np.int64) & num_slots - 1, 1
            )
        used_slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": used_slots, "count": counts[used_slots]})

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "slot long, count long"
    )
    return partial_counts.groupBy("slot").agg(F.sum("count").alias("count"))


def with_prefixes(
    lines: DataFrame, bands: Sequence[int], similarity: Fraction
) -> DataFrame:
    """Replace ``line`` with its ``size``, bitmap and packed ``prefix``. Lines must not be blank."""
    numerator, denominator = similarity.as_integer_ratio()
    band_by_slot = np.array(bands, np.uint8)

    def add_prefixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, offsets = _ordered_tokens(batch["line"], band_by_slot)
        sizes = np.diff(offsets)
        max_unshared = sizes * (denominator - numerator) // denominator
        min_pairs = np.where(sizes > LONG_LINE, 2, 1)
        lengths = np.minimum(
            sizes,
            max_unshared
            + (sizes - max_unshared) * (denominator - numerator) // numerator
            + min_pairs,
        )
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = 1 << _TOKEN_BITS
        indices = np.repeat(offsets[:-1], lengths) + _positions_within_runs(lengths)
        pairs = slice_bytes(
            scramble(tokens[indices] * _HASH_MULTIPLIER + next_tokens[indices]),
            sizes_to_offsets(lengths),
        )
        for parity, name in enumerate(BITMAP_COLUMNS):
            bit_masks = (tokens & 1 == parity).astype(np.uint64) << (tokens >> 1 & 63)
            bitmaps = np.bitwise_xor.reduceat(bit_masks, offsets[:-1])
            batch = batch.append_column(name, pa.array(bitmaps.view(np.int64)))
        return (
            batch.drop_columns("line")
            .append_column("size", pa.array(sizes, "int32"))
            .append_column("prefix", pairs.cast(pa.binary()))
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1 << _LINE_BITS):
                yield add_prefixes(batch.slice(start, 1 << _LINE_BITS))

    passthrough_ddl = lines.drop("line").schema.toNullable().toDDL()
    bitmap_ddl = ", ".join(f"{name} long" for name in BITMAP_COLUMNS)
    return lines.mapInArrow(
        process_batches, f"{passthrough_ddl}, {bitmap_ddl}, size int, prefix binary"
    )


def split_hot_pairs(
    indexed_lines: DataFrame, hot_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of hot pairs, and the other shared entries joined to their line bitmaps."""
    shared_entries = materialize(find_shared_entries(indexed_lines, hot_threshold))
    cold_entries = shared_entries.filter("NOT crowded").drop("crowded")
    return shared_entries.filter("crowded"), cold_entries.join(
        indexed_lines.select("line_id", *BITMAP_COLUMNS), "line_id"
    )


def find_shared_entries(indexed_lines: DataFrame, crowd: int) -> DataFrame:
    """Return the prefix entries whose ``pair`` also appears in another line's prefix.

    A pair is hot, and flagged ``crowded``, if it appears in more than ``crowd`` lines. As soon as
    that is detected in a batch or hash range, the pair is collapsed to one flagged entry, so no
    single task has to collect all entries of a hot pair.
    """
    num_entries = (
        indexed_lines.agg(F.sum(octet_length("prefix"))).first()[0] or 0
    ) // 8
    parallelism = indexed_lines.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(parallelism, math.ceil(num_entries / ENTRIES_PER_RANGE))

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            entries, hot_entries = _collapse_hot_pairs(_build_entries(batch), crowd)
            yield _pack_entries_by_range(
                entries, (entries[:, _PAIR] >> 32) * num_ranges >> 32
            )
            yield _pack_entries_by_range(
                hot_entries, scramble(hot_entries[:1, _LINE_ID]) % num_ranges
            )

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((0, 3), np.uint64)
        for batch in batches:
            if len(buffer) > 2 * ENTRIES_PER_RANGE:
                buffer, hot_entries = _collapse_hot_pairs(buffer, crowd)
                yield _entries_to_batch(hot_entries)
            buffer = np.vstack(
                (
                    buffer,
                    to_bytes_and_offsets(batch["entries"])[0]
                    .view(np.uint64)
                    .reshape(-1, 3),
                )
            )
        buffer, is_start = _mark_hot_pairs(buffer, crowd)
        yield _entries_to_batch(
            buffer.compress(
                ~(is_start & np.roll(is_start, -1)) | _is_hot(buffer), axis=0
            )
        )

    prefixes = indexed_lines.select("line_id", "size", "prefix")
    packed_entries = prefixes.mapInArrow(
        partition_entries, "range long, entries binary"
    )
    return packed_entries.groupBy("range").applyInArrow(
        filter_shared, _SHARED_ENTRIES_SCHEMA
    )


def _positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word in eight-byte chunks, returning the hashes and each text's offset into them."""
    data, text_offsets = to_bytes_and_offsets(texts)
    in_word = (data != 32) & (data - 9 > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:])
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def read_chunk(first_byte: np.ndarray, last_byte: np.ndarray) -> np.ndarray:
        return uint64_view[first_byte] << (
            8 * np.maximum(first_byte + 7 - last_byte, 0)
        ).view(np.uint64)

    spans = ends - starts
    hashes = read_chunk(starts, ends) * _HASH_MULTIPLIER + spans.view(np.uint64)
    long_words = np.flatnonzero(spans >= 8)
    extra_chunks = spans[long_words] >> 3
    word_idx = np.repeat(long_words, extra_chunks)
    chunk_idx = _positions_within_runs(extra_chunks) + 1
    chunk_hashes = scramble(
        read_chunk(starts[word_idx] + 8 * chunk_idx, ends[word_idx])
        + chunk_idx.view(np.uint64) * _HASH_MULTIPLIER
    )
    hashes[long_words] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
    )
    return scramble(hashes), np.searchsorted(starts, text_offsets)


def _ordered_tokens(
    lines: pa.Array, band_by_slot: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct tokens, rarest first, and each line's offset into them."""
    hashes, offsets = _hash_words(lines)
    bands = band_by_slot[hashes.view(np.int64) & len(band_by_slot) - 1].astype(
        np.uint64
    )
    line_keys = np.arange(len(lines), dtype=np.uint64) << _TOKEN_BITS
    tokens = bands << _HASH_BITS | hashes >> 64 - _HASH_BITS
    keys = np.sort(np.repeat(line_keys, np.diff(offsets)) | tokens)
    keys = keys[_is_run_start(keys)]
    return keys & (1 << _TOKEN_BITS) - 1, np.append(
        np.searchsorted(keys, line_keys), len(keys)
    )


def _build_entries(batch: pa.RecordBatch) -> np.ndarray:
    pairs, offsets = to_bytes_and_offsets(batch["prefix"])
    lengths = np.diff(offsets) // 8
    line_ids = np.repeat(batch["line_id"].to_numpy(), lengths)
    sizes = np.repeat(batch["size"].to_numpy().astype(np.int64), lengths)
    columns = (
        pairs.view(np.int64),
        line_ids,
        sizes << 32 | _positions_within_runs(lengths) << 1,
    )
    return np.column_stack(columns).view(np.uint64)


def _is_hot(entries: np.ndarray) -> np.ndarray:
    return (entries[:, _DETAILS] & 1).astype(bool)


def _mark_hot_pairs(entries: np.ndarray, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Return entries sorted by pair with hot ones flagged, and a mask of each pair's first entry."""
    entries = entries.take(np.argsort(entries[:, _PAIR].copy()), axis=0)
    pairs = entries[:, _PAIR].copy()
    over_limit = pairs[crowd:][pairs[crowd:] == pairs[: max(0, len(pairs) - crowd)]]
    hot_pairs = np.unique(np.append(over_limit, pairs[_is_hot(entries)]))
    starts = np.searchsorted(pairs, hot_pairs)
    counts = np.searchsorted(pairs, hot_pairs, "right") - starts
    entries[np.repeat(starts, counts) + _positions_within_runs(counts), _DETAILS] |= 1
    return entries, _is_run_start(pairs)


def _collapse_hot_pairs(
    entries: np.ndarray, crowd: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted entries with only one per hot pair, and the hot entries that were removed."""
    entries, is_start = _mark_hot_pairs(entries, crowd)
    is_hot_duplicate = _is_hot(entries) & ~is_start
    return entries.compress(~is_hot_duplicate, axis=0), entries.compress(
        is_hot_duplicate, axis=0
    )


def _pack_entries_by_range(
    entries: np.ndarray, range_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack one row per run of equal ``range_ids``. The last run takes all remaining entries."""
    starts = np.flatnonzero(_is_run_start(range_ids))
    packed = slice_bytes(entries.ravel(), 3 * np.append(starts, len(entries))).cast(
        pa.binary()
    )
    return pa.record_batch(
        {"range": range_ids[starts].view(np.int64), "entries": packed}
    )


def _entries_to_batch(entries: np.ndarray) -> pa.RecordBatch:
    pairs, line_ids, details = np.ascontiguousarray(entries.T).view(np.int64)
    return pa.record_batch(
        {
            "pair": pairs,
            "line_id": line_ids,
            "size": (details >> 32).astype(np.int32),
            "position": (details >> 1 & 2**31 - 1).astype(np.int32),
            "crowded": _is_hot(entries),
        }
    )
