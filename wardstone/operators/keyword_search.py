"""Exact top-k keyword search for many searches over a large corpus.

A document's score is the number of times the search's terms occur in it as substrings. Nearly
every document matches nearly every search, so a plain join on terms would approach a cross join.
Two strategies avoid this: a small search set is broadcast and the corpus is scanned per partition
(``keyword_scan``), while a large one uses a pruned inverted index (``keyword_index``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, lower, transform

from wardstone.operators import keyword_index, keyword_scan
from wardstone.sources.tables import repartition_small_input

# Maximum total size of search text to broadcast.
BROADCAST_BYTES = 8 << 20


def find_top_documents(
    searches: DataFrame,
    documents: DataFrame,
    k: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents per search as ``search_id``, ``place``, ``doc_id``, ``score``.

    ``searches`` has ``search_id`` and ``text``; ``documents`` has ``doc_id`` and ``text``. Terms
    are a search's lowercased words that meet the minimum length, with punctuation and duplicates
    preserved. Ties go to the smaller id, and documents that score 0 are also ranked.
    """
    words = keyword_index.long_words(coalesce("text", lit("")))
    search_terms = searches.select(
        "search_id", transform(words, lambda w: lower(w)).alias("terms")
    )
    search_bytes = searches.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 16), 0)"
    ).first()[0]
    strategy = keyword_scan if search_bytes <= broadcast_bytes else keyword_index
    # Spark and Python use different Unicode versions, so all case conversion is done in Spark.
    corpus = repartition_small_input(documents, "doc_id").select(
        "doc_id", lower("text").alias("text")
    )
    scored = strategy.contenders(search_terms, corpus, k)
    return keyword_index.top_k_per_search(scored, k).select(
        "search_id", "place", "doc_id", "score"
    )
