"""Test token IDs against the reference tokenizer and the histogram against sorted lengths."""

import math
import os
from fractions import Fraction
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_documents, generate_text
from wardstone.llm import tokenizer
from wardstone.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)

FRAGMENTS = [*" \n\t\x1c\x85\xa0  　aé한漢😀1.", "  ", " the", "'s", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(
    max_size=20
)


@cache
def load_encoders(name=tokenizer.DEFAULT_FILE):
    definition = tokenizer.read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    return tokenizer.Encoder(definition), Tokenizer.from_str(definition)


def reference_token_ids(text, name=tokenizer.DEFAULT_FILE):
    return load_encoders(name)[1].encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [tokenizer.DEFAULT_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert encode_texts(load_encoders(name)[0], texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 50)
    encoder = tokenizer.Encoder(tokenizer.read_tokenizer())
    for text in (generate_text(seed, 900, vocabulary=400) for seed in range(3)):
        assert encode_texts(encoder, [text]) == [reference_token_ids(text)]


def test_histogram_totals_quantiles_and_truncation_match_reference(spark):
    rows = (
        make_documents(*(generate_text(seed, seed * seed % 400) for seed in range(86)))
        + EDGE_CASE_ROWS
    )
    lengths = sorted(len(reference_token_ids(row["text"])) for row in rows)
    histogram_df = length_histogram(documents(spark, rows))

    histogram_rows = histogram_df.collect()
    assert (
        sorted(row.n_tokens for row in histogram_rows for _ in range(row.documents))
        == lengths
    )
    for row in histogram_rows:
        assert (row.total_documents, row.total_tokens) == (100, sum(lengths))
        assert row.tokens_from == sum(n for n in lengths if n >= row.n_tokens)
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
        assert row.quantile == sum(n <= row.n_tokens for n in lengths) / 100

    limits = [0, 1, 333, 2048, 10**6]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert sorted(map(tuple, truncated_totals(histogram_df, limits).collect())) == [
        (
            limit,
            sum(n > limit for n in lengths),
            sum(lengths) - retained_tokens[limit],
            retained_tokens[limit],
        )
        for limit in limits
    ]
    quantiles = [0.07, 0.5, 0.55, 0.99, 1.0]
    assert dict(length_quantiles(histogram_df, quantiles).collect()) == {
        quantile: lengths[math.ceil(Fraction(str(quantile)) * 100) - 1]
        for quantile in quantiles
    }


def test_empty_table_has_empty_histogram(spark):
    histogram_df = length_histogram(documents(spark, []))
    assert histogram_df.collect() == truncated_totals(histogram_df, [8]).collect() == []
