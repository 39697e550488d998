"""Test SimHash groups against bit-by-bit reference fingerprints and an all-pairs comparison."""

import re
from collections import Counter
from random import Random

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import make_df
from wardstone.llm.components import find_component_roots
from wardstone.llm.simhash import (
    build_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, radius):
    groups = []
    for fingerprint in set(fingerprints):
        neighbors = [
            g
            for g in groups
            if any(((fingerprint ^ x) & UINT64_MASK).bit_count() <= radius for x in g)
        ]
        groups = [group for group in groups if group not in neighbors] + [
            {fingerprint}.union(*neighbors)
        ]
    return groups


def make_corpus():
    base_texts = [generate_text(seed, 300) for seed in range(6)]
    variants = [f"{base_texts[i % 6]} {generate_text(i, i // 6)}" for i in range(90)]
    return (
        make_documents(*variants, base_texts[0].upper(), "ONE", "Élan", "élan")
        + EDGE_CASE_ROWS
    )


def test_simhash_counters_do_not_overflow_on_long_text():
    text = "a b c " * 30_000 + generate_text(0, 100)
    assert simhash(text.encode(), 3) & UINT64_MASK == reference_simhash(text)


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark):
    rows = make_corpus()
    fingerprints = [(row["doc_id"], reference_simhash(row["text"])) for row in rows]
    groups = reference_clusters([value for _, value in fingerprints], 2)
    assert max(map(len, groups)) > 3
    min_doc_ids = []
    for group in groups:
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in group and doc_id is not None
        ]
        min_doc_ids.append(min(ids, default=None))
    group_id_by_fingerprint = {
        value: doc_id for group, doc_id in zip(groups, min_doc_ids) for value in group
    }

    docs_df = documents(spark, rows)
    actual = find_near_duplicate_groups(docs_df).collect()
    assert Counter(
        (doc_id, value & UINT64_MASK, group_id) for doc_id, value, group_id in actual
    ) == Counter(
        (doc_id, value, group_id_by_fingerprint[value])
        for doc_id, value in fingerprints
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_doc_ids
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_hamming_edges_yield_same_components_as_all_pairs(spark, radius):
    rng = Random(radius)
    values = {sum(1 << bit for bit in rng.sample(range(46, 64), 5)) for _ in range(150)}
    values |= {value ^ 1 << rng.randrange(64) for value in values}
    signed_values = [(value + 2**63) % 2**64 - 2**63 for value in values]
    df = make_df(
        spark, ({"fingerprint": value} for value in signed_values), "fingerprint long"
    )
    expected = {
        node: min(g)
        for g in reference_clusters(signed_values, radius)
        for node in g - {min(g)}
    }
    assert sorted(
        find_component_roots(build_hamming_edges(df, radius)).collect()
    ) == sorted(expected.items())


def test_long_chain_forms_one_connected_component(spark):
    roots_df = find_component_roots(
        spark.range(1, 200).selectExpr("id AS high", "id - 1 AS low")
    )
    assert sorted(roots_df.collect()) == [(node, 0) for node in range(1, 200)]


def test_empty_table_has_no_groups(spark):
    docs_df = documents(spark, [])
    assert (
        find_near_duplicate_groups(docs_df).collect()
        == drop_near_duplicates(docs_df).collect()
        == []
    )
