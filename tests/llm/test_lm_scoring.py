"""Test Stupid Backoff scores against brute-force and SQL reference implementations."""

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import connect_duckdb
from wardstone.llm import batches
from wardstone.llm.lm_scoring import score_documents
from wardstone.llm.queries import backoff_scores
from wardstone.plans.statements import load_statement


def count_ngrams(words, order):
    sizes = range(1, order + 1)
    return Counter(
        tuple(words[i : i + n]) for n in sizes for i in range(len(words) - n + 1)
    )


def brute_force_scores(rows, order):
    tokenized_docs = [
        [w.lower().strip(batches.PUNCTUATION) for w in split_words(row["text"])]
        for row in rows
    ]
    corpus_counts = Counter()
    for words in tokenized_docs:
        corpus_counts.update(count_ngrams(words, order))
    for row, words in zip(rows, tokenized_docs):
        doc_counts, n_other_words = count_ngrams(words, order), sum(
            map(len, tokenized_docs)
        ) - len(words)

        def count(ngram):
            return (
                corpus_counts[ngram] - doc_counts[ngram]
                if ngram
                else max(n_other_words, 1)
            )

        def score(ngram):
            if not ngram:
                return 1 / count(())
            return (
                count(ngram) / count(ngram[:-1])
                if count(ngram)
                else 0.4 * score(ngram[1:])
            )

        ngrams = (
            tuple(words[max(0, i - order + 1) : i + 1]) for i in range(len(words))
        )
        yield row["doc_id"], len(words), round(
            sum(math.log(score(ngram)) for ngram in ngrams), 4
        )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_brute_force_across_blocks_and_partitions(
    spark, monkeypatch, order
):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    rows = (
        make_documents(
            *(generate_text(seed, 5 * seed, vocabulary=12) for seed in range(40))
        )
        + EDGE_CASE_ROWS
    )
    scores = score_documents(
        documents(spark, rows), order=order, words_per_partition=5000
    )
    actual = Counter(
        (row.doc_id, row.n_words, round(row.log_score, 4)) for row in scores.collect()
    )
    assert actual == Counter(brute_force_scores(rows, order))


def test_uses_ngram_counts_from_reference_corpus(spark):
    reference_docs = documents(spark, make_documents("a b c", "a b d", "b e"))
    docs = documents(spark, make_documents("A b, c.", "a b e", "z", None))
    scores = {
        row.doc_id: row for row in score_documents(docs, reference_docs).collect()
    }
    assert scores[0].log_score == pytest.approx(math.log(2 / 8 * 2 / 2 * 1 / 2))
    assert scores[1].log_score == pytest.approx(math.log(2 / 8 * 2 / 2 * 0.4 * 1 / 3))
    assert (scores[2].n_unknown, scores[2].perplexity) == (1, pytest.approx(8 / 0.4))
    assert (scores[3].log_score, scores[3].perplexity) == (0, None)


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, [])).collect() == []


def test_sample_scores_match_reference_sql(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        expected = sorted(
            connection.execute(load_statement("backoff_scores")).fetchall()
        )
    actual = sorted(map(tuple, backoff_scores(spark, sample_dir).collect()))
    assert actual == [pytest.approx(row) for row in expected]
