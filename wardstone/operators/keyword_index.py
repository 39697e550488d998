"""Keyword search using an inverted index, for search sets too large to broadcast.

Based on threshold algorithms for distributed top-k (Cao and Wang, PODC 2004) and the score
bounds of MaxScore (Turtle and Flood, 1995):

1. Score the top documents for a search's individual terms. The k-th best score among them is the
   threshold (the ``bar`` column), a lower bound for every document in the result.
2. A document can reach the threshold only if it contains an essential term often enough. Join
   only those postings to the search, and compute full scores for their documents.

Pruning never drops a top-k document, and a common term is joined only to its top few postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    substring,
    xxhash64,
)

from wardstone.functions.text import ColumnOrName
from wardstone.operators.joins import lookup, top_k_per_key
from wardstone.sources.store import stage

MIN_TERM_LENGTH = 4

# Terms are looked up by a prefix of at most this length and then verified in full.
STEM_LENGTH = 12

# Candidates scored per rank to set the threshold. More improve pruning but don't affect results.
CANDIDATES_PER_RANK = 8

_PAIR_KEY = ("search_id", "doc_id")


def long_words(text: ColumnOrName) -> Column:
    """Extract whitespace-delimited tokens of at least ``MIN_TERM_LENGTH`` characters."""
    return regexp_extract_all(text, lit(rf"(?U)\S{{{MIN_TERM_LENGTH},}}"), 0)


def top_k_per_search(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` scores per search, ranked in ``place``. Ties go to the smaller id."""
    return top_k_per_key(scored, ["search_id"], [desc("score"), "doc_id"], k)


def contenders(searches: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Return candidates (``search_id``, ``doc_id``, ``score``) including each search's top k."""
    terms = stage(
        searches.select("search_id", explode("terms").alias("term"))
        .groupBy("search_id", "term")
        .agg(count("*").alias("repeats"))
    )
    # Duplicate texts have equal scores, so only the first k copies can reach the top k.
    eligible_docs = top_k_per_key(corpus, [sha2("text", 256)], ["doc_id"], k)
    index = stage(postings(eligible_docs, terms.select("term").distinct()))
    top_postings = stage(top_k_per_key(index, ["term"], [desc("hits"), "doc_id"], k))

    min_hits = _compute_required_hits(
        terms, top_postings, _compute_score_thresholds(terms, top_postings, index, k)
    )
    probes = min_hits.withColumn(
        "band",
        explode(sequence(_hit_count_bucket("needed"), _hit_count_bucket("peak"))),
    )
    bucketed_index = index.withColumn("band", _hit_count_bucket("hits"))
    candidates = lookup(probes, bucketed_index, ["term", "band"], "inner").filter(
        "hits >= needed"
    )

    # Pad with the lowest document ids in case fewer than k documents match a search.
    first_doc_ids = [
        doc_id
        for (doc_id,) in corpus.select("doc_id").orderBy("doc_id").limit(k).collect()
    ]
    padding = searches.withColumn("doc_id", explode(lit(first_doc_ids)))
    return _score_pairs(
        candidates.select(*_PAIR_KEY).union(padding.select(*_PAIR_KEY)).distinct(),
        terms,
        index,
    )


def postings(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the frequency (``hits``) of each ``term`` in each lowercase document containing it.

    Terms contain no whitespace, so each match falls within one word. Candidate terms are computed
    once per distinct word, by joining its substrings to the term prefixes.
    """
    words = (
        corpus.select("doc_id", explode(long_words("text")).alias("word"))
        .groupBy("doc_id", "word")
        .agg(count("*").alias("uses"), xxhash64("word").alias("word_key"))
    )
    substring_pattern = lit(f"(?s)(?=(.{{{MIN_TERM_LENGTH},{STEM_LENGTH}}})).")
    substrings = (
        words.select("word_key", "word")
        .distinct()
        .withColumn("rest", explode(regexp_extract_all("word", substring_pattern, 1)))
        .withColumn("size", expr(f"explode(sequence({MIN_TERM_LENGTH}, length(rest)))"))
        .selectExpr("word_key", "left(rest, size) AS stem")
    )
    prefixes = vocabulary.withColumn("stem", substring("term", 1, STEM_LENGTH))
    candidate_terms = (
        lookup(substrings, prefixes, ["stem"], "inner")
        .select("word_key", "term")
        .distinct()
    )
    hits_per_word = "(length(word) - length(replace(word, term))) DIV length(term)"
    return (
        lookup(words, candidate_terms, ["word_key"], "inner")
        .groupBy("doc_id", "term")
        .agg(expr(f"sum(uses * ({hits_per_word})) AS hits"))
        .filter("hits > 0")
    )


def _compute_score_thresholds(
    terms: DataFrame, top_postings: DataFrame, index: DataFrame, k: int
) -> DataFrame:
    """Return a lower bound on each search's k-th best score, or 1 if fewer than ``k`` match."""
    partial_scores = _sum_scores(lookup(terms, top_postings, ["term"], "inner"))
    candidates = top_k_per_search(partial_scores, CANDIDATES_PER_RANK * k).select(
        *_PAIR_KEY
    )
    threshold = expr(f"if(count(*) = {k}, min(score), 1) AS bar")
    return (
        top_k_per_search(_score_pairs(candidates, terms, index), k)
        .groupBy("search_id")
        .agg(threshold)
    )


def _compute_required_hits(
    terms: DataFrame, top_postings: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return each search's essential terms with their minimum hit counts (``needed``).

    A document must meet at least one of these minimums to reach the threshold. Non-essential terms
    together contribute less than half the threshold and are assumed to score their upper bound.
    The remainder is split among the essential terms in proportion to their maximum hits (``peak``).
    """
    max_hits = top_postings.filter("place = 1").selectExpr("term", "hits AS peak")
    search_window = Window.partitionBy("search_id")
    max_score = expr("repeats * peak")
    is_non_essential = F.sum(max_score).over(
        search_window.orderBy(max_score, "term")
    ) * 2 < col("bar")
    return (
        lookup(terms, max_hits, ["term"], "inner")
        .join(thresholds, "search_id")
        .withColumn("is_light", is_non_essential)
        .withColumns(
            {
                "light": expr("sum(if(is_light, repeats * peak, 0))").over(
                    search_window
                ),
                "weighty": expr("sum(if(is_light, 0, repeats * peak))").over(
                    search_window
                ),
            }
        )
        .filter("NOT is_light")
        .withColumn("needed", expr("(peak * (bar - light) + weighty - 1) DIV weighty"))
        .select("search_id", "term", "peak", "needed")
    )


def _hit_count_bucket(column: str) -> Column:
    """Return a count's log2 bucket, which turns the minimum-hits check into an equi-join key."""
    return length(F.bin(column))


def _score_pairs(pairs: DataFrame, terms: DataFrame, index: DataFrame) -> DataFrame:
    return _sum_scores(
        lookup(lookup(pairs, terms, ["search_id"]), index, ["doc_id", "term"])
    )


def _sum_scores(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_PAIR_KEY).agg(
        expr("coalesce(sum(repeats * hits), 0) AS score")
    )
