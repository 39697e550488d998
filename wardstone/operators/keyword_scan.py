"""Keyword search for a set of searches that is small enough to broadcast.

Each task matches all terms in one pass over its partition and emits only its local top k per
search, so the corpus is read once and never indexed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contenders(searches: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Return candidates (``search_id``, ``doc_id``, ``score``) including each search's top k.

    Texts must be lowercase. The searches are broadcast, so the caller must check their size.
    """
    broadcast_searches = corpus.sparkSession.sparkContext.broadcast(searches.toArrow())

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _Scorer(broadcast_searches.value).best(batches, k)

    types = dict(searches.dtypes + corpus.dtypes)
    schema = f"search_id {types['search_id']}, doc_id {types['doc_id']}, score bigint"
    return corpus.sortWithinPartitions("doc_id").mapInArrow(score_partition, schema)


class _Scorer:
    """Scores documents against the searches within one task."""

    def __init__(self, searches: pa.Table) -> None:
        self.search_ids = searches["search_id"].combine_chunks()
        self.totals = np.zeros(len(searches), np.int64)
        term_lists = searches["terms"].combine_chunks()
        encoded_terms = term_lists.flatten().dictionary_encode()
        self.terms = encoded_terms.dictionary.to_pylist()
        term_ids = encoded_terms.indices.to_numpy()
        # Search indices are stored contiguously by term, once per occurrence in the search.
        self.postings = pc.list_parent_indices(term_lists).to_numpy()[
            np.argsort(term_ids)
        ]
        self.posting_counts = np.bincount(term_ids)
        self.posting_ends = np.cumsum(self.posting_counts)
        self.overlaps_itself = np.array(
            [
                any(term.startswith(term[i:]) for i in range(1, len(term)))
                for term in self.terms
            ],
            dtype=bool,
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(self.terms):
            self.automaton.add_word(term, term_id)
        self.automaton.make_automaton()

    def scores(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching search indices, once per term, and the text's score for each."""
        hits = self.automaton.iter(text) if self.terms else ()
        term_ids, counts = np.unique(
            np.fromiter(map(itemgetter(1), hits), int), return_counts=True
        )
        for i in np.flatnonzero(self.overlaps_itself[term_ids] & (counts > 1)):
            counts[i] = text.count(self.terms[term_ids[i]])
        sizes = self.posting_counts[term_ids]
        offsets = np.repeat(self.posting_ends[term_ids] - np.cumsum(sizes), sizes)
        search_indices = self.postings[offsets + np.arange(len(offsets))]
        np.add.at(self.totals, search_indices, np.repeat(counts, sizes))
        scores = self.totals[search_indices]
        self.totals[search_indices] = 0
        return search_indices, scores

    def best(
        self, batches: Iterable[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` documents for each search. Documents must be sorted by id."""
        top_scores = np.zeros((len(self.search_ids), k), np.int64)
        top_ids = np.empty(top_scores.shape, object)
        doc_count = 0
        for doc_id, text in (row for batch in batches for row in zip(*batch.columns)):
            search_indices, scores = self.scores(text.as_py() or "")
            last_slot = min(doc_count, k - 1)
            doc_count = doc_count + 1
            if doc_count <= k:
                top_ids[:, last_slot] = doc_id.as_py()
            # A later document needs a strictly higher score to displace an earlier one.
            is_higher = scores > top_scores[search_indices, last_slot]
            if is_higher.any():
                improved, idx = np.unique(search_indices[is_higher], return_index=True)
                top_scores[improved, last_slot], top_ids[improved, last_slot] = (
                    scores[is_higher][idx],
                    doc_id.as_py(),
                )
                order = np.argsort(-top_scores[improved], kind="stable")
                top_scores[improved] = np.take_along_axis(
                    top_scores[improved], order, 1
                )
                top_ids[improved] = np.take_along_axis(top_ids[improved], order, 1)
        if num_results := min(doc_count, k):
            yield pa.record_batch(
                {
                    "search_id": self.search_ids.take(
                        np.arange(len(top_ids)).repeat(num_results)
                    ),
                    "doc_id": pa.array(top_ids[:, :num_results].ravel(), doc_id.type),
                    "score": top_scores[:, :num_results].ravel(),
                }
            )
