"""Compact document fingerprints using one-permutation MinHash in native Spark expressions.

Each shingle is hashed once; the hash's top bits select a bin, and each bin keeps its minimum hash
(Li et al., 2012). Empty bins are filled by optimal densification (Shrivastava, 2017). Only a few
low bits of each bin are stored, and similarity is corrected for random collisions
(Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardstone.llm.columns import index_range, let, words

DIRECT_PROBES = 16

_HASH_BITS = 62


@dataclass(frozen=True)
class MinHash:
    """MinHash fingerprint configuration. Defaults to 256 bins of 4 bits (128 bytes).

    Fingerprints are only comparable if they use the same layout and seed.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "Bins and bits must be powers of two, and bits at most 32."
            )
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "A fingerprint needs 64 bits or more, and a shingle a word or more."
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the text's fingerprint, with the bins packed into an array of longs.

        Text that is empty or shorter than one shingle counts as a single shingle. Null is treated
        as empty.
        """
        minima = let(
            transform(words(text), lambda word: xxhash64(word)), self._bin_minima
        )
        return let(let(minima, self._densified), self._packed)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two shingle sets from their fingerprints.

        Returns null if either fingerprint is null.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))

        def count_mismatches(a: Column, b: Column) -> Column:
            diff = a.bitwiseXOR(b)
            for step in range(self.bits.bit_length() - 1):
                diff = diff.bitwiseOR(shiftrightunsigned(diff, 1 << step))
            return bit_count(diff if self.bits == 1 else diff.bitwiseAND(low_bit_mask))

        mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        similarity = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return let(similarity, lambda value: when(value < 0, 0.0).otherwise(value))

    @property
    def _value_bits(self) -> int:
        return _HASH_BITS - (self.bins.bit_length() - 1)

    def _bin_of(self, value: Column) -> Column:
        return shiftright(value, self._value_bits)

    def _bin_minima(self, word_hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin.

        Each bin's maximum value is added as a sentinel before sorting, so no bin is skipped.
        """
        bin_width = 1 << self._value_bits

        def hash_shingle(start: Column) -> Column:
            shingle = (
                get(word_hashes, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(
                xxhash64(lit(self.seed), *shingle), 64 - _HASH_BITS
            )

        def keep_first_per_bin(values: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return ~self._bin_of(value).eqNullSafe(
                    self._bin_of(get(values, index - 1))
                )

            return F.filter(values, is_first_in_bin)

        num_shingles = greatest(size(word_hashes) - self.shingle_words + 1, lit(1))
        sentinels = sequence(
            lit(bin_width - 1), lit(self.bins * bin_width - 1), lit(bin_width)
        )
        hashes = concat(transform(index_range(num_shingles), hash_shingle), sentinels)
        minima = let(sort_array(hashes), keep_first_per_bin)
        return zip_with(
            minima, sentinels, lambda value, sentinel: when(value != sentinel, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its pseudorandom probe sequence.

        The sequence depends only on the bin index. It starts with ``DIRECT_PROBES`` hashed probes,
        then covers all bins by hashed rank, so it terminates even for text with a single shingle.
        """

        def fill_empty_bins(non_null_minima: Column) -> Column:
            def resolve_bin(bin_value: Column, bin_index: Column) -> Column:
                def compute_rank(value: Column) -> Column:
                    source_bin = self._bin_of(value)
                    return (
                        xxhash64(bin_index, source_bin).bitwiseAND(-self.bins)
                        + source_bin
                    )

                probes = [
                    F.hash(bin_index, lit(attempt)) for attempt in range(DIRECT_PROBES)
                ]
                probes.append(array_min(transform(non_null_minima, compute_rank)))
                probe_indices = (
                    probe.bitwiseAND(self.bins - 1).cast("int") for probe in probes
                )
                return coalesce(
                    bin_value, *(get(minima, index) for index in probe_indices)
                )

            return transform(minima, resolve_bin)

        return let(F.filter(minima, lambda value: value.isNotNull()), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        """Pack the low bits of each bin into longs.

        Values are rehashed with their bin index so that copied values collide independently.
        """
        bins_per_long = 64 // self.bits

        def append_bin(packed: Column, index: Column) -> Column:
            low_bits = xxhash64(get(values, index), index).bitwiseAND(
                (1 << self.bits) - 1
            )
            return shiftleft(packed, self.bits).bitwiseOR(low_bits)

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)),
            lambda i: aggregate(
                sequence(i, i + bins_per_long - 1), lit(0).cast("long"), append_bin
            ),
        )


def add_fingerprints(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of ``text`` as column ``name``, without deduplicating or shuffling."""
    return docs.withColumn(name, minhash.fingerprint(col(text)))


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    hex_parts = transform(fingerprint, lambda part: lpad(F.hex(part), 16, "0"))
    return lower(array_join(hex_parts, ""))
