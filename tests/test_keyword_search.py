"""Tests for keyword search against a brute-force reference that scores every pair."""

import random

import pytest
from pyspark.sql.functions import lower

from tests.support import (
    make_df,
    get_physical_plan,
    override_spark_conf,
    read_input_rows,
)
from wardstone.operators import keyword_scan
from wardstone.operators.keyword_index import contenders, long_words
from wardstone.operators.keyword_search import BROADCAST_BYTES, find_top_documents


def generate_texts(count, length_limit, seed):
    # A small alphabet makes terms frequently overlap themselves and each other.
    rng = random.Random(seed)
    texts = (
        "".join(rng.choices("aaaAbbÉ ", k=rng.randrange(length_limit)))
        for _ in range(count)
    )
    return [None, "", *texts]


def reference_ranking(queries, documents, k):
    for search_id, query in enumerate(queries):
        terms = [word.lower() for word in (query or "").split() if len(word) > 3]
        scores = [
            sum((text or "").lower().count(term) for term in terms)
            for text in documents
        ]
        top_doc_ids = sorted(range(len(documents)), key=lambda doc_id: -scores[doc_id])[
            :k
        ]
        yield from (
            (search_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_doc_ids, 1)
        )


def table(spark, key, texts):
    rows = [{key: i, "text": text} for i, text in enumerate(texts)]
    return make_df(spark, rows[::-1], f"{key} bigint, text string")


def run_search(spark, queries, documents, k, **options):
    input_dfs = table(spark, "search_id", queries), table(spark, "doc_id", documents)
    return find_top_documents(*input_dfs, k, **options)


parametrize_scan_and_index = pytest.mark.parametrize(
    "limit", [BROADCAST_BYTES, 0], ids=["scan", "index"]
)


@parametrize_scan_and_index
def test_search_matches_reference_ranking(spark, limit):
    queries = generate_texts(40, 40, seed=1)
    documents = generate_texts(150, 300, seed=2) * 2
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 32}
    ):
        result_df = run_search(spark, queries, documents, 3, broadcast_bytes=limit)
        assert sorted(result_df.collect()) == list(
            reference_ranking(queries, documents, 3)
        )
    assert ("MapInArrow" in get_physical_plan(result_df)) == bool(limit)


@parametrize_scan_and_index
def test_handles_fewer_than_k_documents_and_queries_without_terms(spark, limit):
    assert run_search(spark, ["a b"], ["a b"], 2, broadcast_bytes=limit).collect() == [
        (0, 1, 0, 0)
    ]
    assert run_search(spark, ["word"], [], 2, broadcast_bytes=limit).collect() == []


@parametrize_scan_and_index
def test_matches_term_at_end_of_long_document_or_word(spark, limit):
    documents = ["", "hay " * 500_000 + "needle", "hay" * 30_000 + "needle"]
    result_df = run_search(spark, ["needle"], documents, 2, broadcast_bytes=limit)
    assert sorted(result_df.collect()) == [(0, 1, 1, 1), (0, 2, 2, 1)]


@parametrize_scan_and_index
def test_unicode_lowercasing_is_consistent_for_queries_and_documents(spark, limit):
    words = ["\ua7cbabc", "İstanbul", "ΟΔΥΣΣΕΥΣ"]
    result_df = run_search(spark, words, ["nothing", *words], 1, broadcast_bytes=limit)
    assert sorted(result_df.collect()) == [(i, 1, i + 1, 1) for i in range(3)]


def test_scan_emits_top_k_once_per_task(spark):
    terms_df = spark.sql("SELECT 1L AS search_id, array('word') AS terms")
    corpus_df = table(
        spark, "doc_id", ["word " * (i % 7) for i in range(100)]
    ).coalesce(1)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 8}
    ):
        assert keyword_scan.contenders(terms_df, corpus_df, 2).collect() == [
            (1, 6, 6),
            (1, 13, 6),
        ]


def test_index_prunes_candidates_despite_duplicate_top_documents(spark, sample_dir):
    documents = [row["text"] for row in read_input_rows(sample_dir, "documents")]
    queries = [row["text"] for row in read_input_rows(sample_dir, "benchmark")]
    documents += [max(documents, key=len)] * (len(documents) // 2)
    terms_df = table(spark, "search_id", queries).withColumn(
        "terms", long_words(lower("text"))
    )
    corpus_df = table(spark, "doc_id", documents).withColumn("text", lower("text"))
    candidates = contenders(terms_df, corpus_df, 2).collect()
    assert len(candidates) < 0.05 * len(queries) * len(documents)
    top_results = run_search(spark, queries, documents, 2).drop("place").collect()
    assert set(top_results) <= set(candidates)
