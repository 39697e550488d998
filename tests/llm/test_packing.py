"""Test bin completion against exhaustive search and packed sequences against reference token IDs."""

from collections import Counter, defaultdict
from itertools import accumulate, chain
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_documents, generate_text
from tests.llm.test_token_counts import reference_token_ids
from wardstone.llm.bin_completion import best_fit_decreasing, complete_bins
from wardstone.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces


def optimal_bin_count(sizes, capacity):
    """Return the optimal bin count, minimizing (bin count, last bin load) for each item subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = [
            (*best[subset ^ 1 << i], s) for i, s in enumerate(sizes) if subset >> i & 1
        ]
        candidates = (
            (n, used + s) if used + s <= capacity else (n + 1, s)
            for n, used, s in transitions
        )
        best.append(min(candidates))
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert Counter(chain(*bins)) == Counter(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def test_completed_search_is_optimal():
    rng, improved_count = Random(0), 0
    for _ in range(800):
        capacity = rng.choice([12, 31, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity * 3 // 5)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(6, 10))]
        bins = complete_bins(sizes, capacity, 10**7)
        assert_valid_packing(bins, sizes, capacity)
        assert len(bins) == optimal_bin_count(sizes, capacity)
        improved_count += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert improved_count > 5


@pytest.mark.parametrize("steps", [0, 50, 2000, 50_000])
def test_step_limited_search_is_valid_and_no_worse_than_best_fit(steps):
    rng = Random(steps)
    sizes = [rng.randint(300, 1100) for _ in range(1500)]
    bins = complete_bins(sizes, 2048, steps)
    assert_valid_packing(bins, sizes, 2048)
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048)) - (steps == 50_000) * 10


def test_packs_thousands_of_small_items_per_bin():
    sizes = [4100] * 2 + [2800] * 30 + [1] * 5000
    bins = complete_bins(sizes, 8192, 20_000)
    assert_valid_packing(bins, sizes, 8192)
    assert len(bins) == 16


def test_packed_sequences_preserve_all_document_tokens(spark):
    boundary_texts = [" a" * size for size in (62, 63, 64, 127)]
    rows = (
        make_documents(
            *boundary_texts, *(generate_text(seed, seed % 37) for seed in range(300))
        )
        + EDGE_CASE_ROWS
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), 64), 64, group_size=100
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for row in rows:
        ids = (*reference_token_ids(row["text"]), 0)
        for piece, end in enumerate(range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)):
            start = max(end - 64, 0)
            expected[row["doc_id"], piece, start, ids[start:end]] += 1
    actual, offsets = Counter(), defaultdict(list)
    for row in pieces:
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(ids.tolist())] += 1
        offsets[row.sequence_id].append(row.offset)
    assert actual == expected
    for sequence_id, sequence in sequences.items():
        assert sum(sequence.lengths) <= 64
        assert sorted(offsets[sequence_id]) == [0, *accumulate(sequence.lengths[:-1])]
    assert len(sequences) <= sum(row.length for row in pieces) / 64 + 12


def test_packing_empty_table_returns_no_rows(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).collect() == []


@pytest.mark.parametrize("length", ["0", "9", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 8)
