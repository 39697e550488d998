"""Test MinHash fingerprints against the exact Jaccard similarity of shingles."""

from statistics import fmean

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import make_df, get_physical_plan
from wardstone.llm.fingerprints import MinHash, add_fingerprints, as_hex


def jaccard(*texts):
    a, b = ({*zip(*(split_words(text)[i:] for i in range(5)))} for text in texts)
    return len(a & b) / len(a | b)


def estimate_similarities(spark, minhash, pairs):
    pairs_df = make_df(
        spark, ({"a": a, "b": b} for a, b in pairs), "a string, b string"
    )
    hashed_df = pairs_df.select(
        *(minhash.fingerprint(col(name)).alias(name) for name in "ab")
    )
    return [
        value
        for (value,) in hashed_df.select(
            minhash.likeness(hashed_df.a, hashed_df.b)
        ).collect()
    ]


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(512, 1), MinHash(128, 16, seed=5)]
)
@pytest.mark.parametrize("n_words", [8, 60, 1500])
def test_similarity_estimate_is_unbiased_at_any_bin_occupancy(spark, minhash, n_words):
    pairs = [
        [
            f"{generate_text(seed, n_words)} {generate_text(f'{seed} {side}', n_words // 4)}"
            for side in "ab"
        ]
        for seed in range(60)
    ]
    estimates = estimate_similarities(spark, minhash, pairs)
    errors = [estimate - jaccard(*pair) for estimate, pair in zip(estimates, pairs)]
    assert abs(fmean(errors)) < 0.02
    assert max(map(abs, errors)) < 0.2


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    pairs = [(f"left {i}", f"right {i}") for i in range(100)]
    assert all(
        0 <= value < 0.1 for value in estimate_similarities(spark, MinHash(), pairs)
    )


def test_texts_with_identical_words_have_similarity_one(spark):
    pairs = [
        (None, ""),
        ("", " \n"),
        ("a  b\tc", "a b c"),
        (generate_text(1, 30_000),) * 2,
    ]
    assert estimate_similarities(spark, MinHash(), pairs) == [1.0] * 4


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(spark):
    result = add_fingerprints(documents(spark, EDGE_CASE_ROWS)).select(
        as_hex(col("fingerprint"))
    )
    fingerprints = [value for (value,) in result.collect()]
    assert [len(value) for value in fingerprints] == [256] * len(EDGE_CASE_ROWS)
    assert len(set(fingerprints)) == len(
        {tuple(split_words(row["text"])) for row in EDGE_CASE_ROWS}
    )
    assert not any(
        name in get_physical_plan(result) for name in ("Python", "Arrow", "Exchange")
    )
    assert add_fingerprints(documents(spark, [])).collect() == []


def test_rejects_layout_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        MinHash(bins=100)
