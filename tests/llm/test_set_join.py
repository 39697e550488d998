"""Test the set similarity join on large clusters of similar sets. All tokens are synthetic."""

from collections import Counter
from fractions import Fraction
from random import Random

from wardstone.llm import set_join
from wardstone.operators.joins import lookup


def test_near_duplicates_are_not_joined_on_every_shared_token(spark, monkeypatch):
    join_row_counts = []

    def lookup_spy(rows, table, on, how="left"):
        result_df = lookup(rows, table, on, how)
        if on == ["token"]:
            join_row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(set_join, "lookup", lookup_spy)
    near_duplicates = [
        [f"x{i}" if n == i % 50 else f"w{n}" for n in range(50)] for i in range(400)
    ]
    rows = [(i, i, tokens) for i, tokens in enumerate(near_duplicates)]
    sets_df = spark.createDataFrame(
        rows, "line_id long, place long, tokens array<string>"
    )
    matched_df = set_join.find_near_duplicate_sets(
        sets_df, set_join.JaccardThreshold(Fraction(4, 5))
    )
    assert sorted(row.line_id for row in matched_df.collect()) == list(range(1, 400))
    # Allow one row for each set's unique token, plus 11 for its prefix tokens.
    assert sum(join_row_counts) <= 12 * len(near_duplicates)


def test_sorts_by_exact_frequency_when_common_tokens_share_a_bucket(spark):
    rng = Random(0)
    tokens = [
        bucket + multiple * set_join.COMMON_TOKEN_BUCKETS
        for bucket in range(4)
        for multiple in range(-3, 3)
    ]
    probabilities = {token: rng.random() for token in tokens}
    token_sets = [
        [t for t in tokens if rng.random() < probabilities[t]] + [100 + i]
        for i in range(300)
    ]
    token_sets += [[token] for token in tokens]
    counts = Counter(token for token_set in token_sets for token in token_set)
    rows = [(i, i, token_set) for i, token_set in enumerate(token_sets)]
    sets_df = spark.createDataFrame(
        rows, "line_id long, place long, tokens array<long>"
    )
    actual = [
        row.tokens
        for row in sorted(set_join._sort_tokens_by_frequency(sets_df).collect())
    ]
    assert actual == [
        sorted(token_set, key=lambda token: (counts[token], token))
        for token_set in token_sets
    ]
