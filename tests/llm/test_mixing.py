"""Test source mixing against reference water-filling, and sampling against exact distributions."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, expr, std

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    document,
    documents,
    generate_text,
    split_words,
)
from tests.support import make_df
from wardstone.llm.hypergeometric import hypergeometric, count_marked_before
from wardstone.llm.mixing import Sharding, cyclic_weights, plan_mix

SOURCES = ["B"] * 2 + ["a"] * 3 + ["b"] * 20 + ["web"] * 10 + ["é"] * 5
ROWS = [
    document(i, generate_text(i, 20 + i % 90), SOURCES[i % 40]) for i in range(800)
] + EDGE_CASE_ROWS
SHARDING = Sharding(min_shards=8, blocks_per_shard=16)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        level = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source for source in weights if weights[source] * level > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * level for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def make_mix_plan(docs):
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)), sharding=SHARDING)


@pytest.fixture(scope="module")
def mix(spark):
    return make_mix_plan(documents(spark, ROWS))


def test_each_source_meets_target_and_upsamples_evenly(mix):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in ROWS:
        sizes[row["source"]] += len(split_words(row["text"]))
    for row in mix.usage().collect():
        rows_by_source[row.source].append(row)
    assert sum(map(len, rows_by_source.values())) == len(ROWS)
    for source, target in reference_targets(sizes).items():
        rows, epochs = rows_by_source[source], target / sizes[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= 0.5
        assert all(
            int(epochs) * r.size <= r.taken <= math.ceil(epochs) * r.size for r in rows
        )


def test_mix_plan_is_independent_of_row_order(spark, mix):
    reordered_mix = make_mix_plan(documents(spark, ROWS[::-1]).repartition(5))
    assert Counter(reordered_mix.draws.collect()) == Counter(mix.draws.collect())


def test_shards_contain_whole_documents_with_interleaved_sources(mix):
    rows = mix.documents().collect()
    n_draws = mix.draws.count()
    assert n_draws - len(set(SOURCES)) - 2 <= len(rows) <= n_draws
    assert {(row.doc_id, row.text) for row in rows} <= {
        (r["doc_id"], r["text"]) for r in ROWS
    }
    for shard in range(8):
        sources = [row.source for row in rows if row.shard == shard]
        assert sum(a != b for a, b in zip(sources, sources[1:])) > len(sources) / 3


def test_sources_without_weight_or_words_are_not_sampled(spark):
    docs = documents(
        spark, [document(1, "a b", "x"), document(2, "c", "y"), document(3, "", "z")]
    )
    weights = make_df(
        spark, ({"source": s, "weight": 1} for s in "xz"), "source string, weight int"
    )
    usage = plan_mix(docs, weights, share=10, sharding=SHARDING).usage()
    assert sorted(usage.select("doc_id", "target", "taken").collect()) == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_mix = make_mix_plan(documents(spark, []))
    assert empty_mix.usage().collect() == empty_mix.documents().collect() == []


def test_split_follows_multivariate_hypergeometric_distribution(spark):
    population = expr("11L")
    n_marked = expr("5L")
    n_trials = 20_000
    counts = (
        count_marked_before(expr(f"{pos}L"), population, n_marked, col("id"))
        for pos in (0, 2, 7, 11)
    )
    outcomes = Counter(spark.range(n_trials).select(*counts).collect())
    assert {(first, last) for first, _, _, last in outcomes} == {(0, 5)}
    for (_, a, b, _), observed in outcomes.items():
        n_combinations = math.comb(2, a) * math.comb(5, b - a) * math.comb(4, 5 - b)
        expected = n_trials * n_combinations / math.comb(11, 5)
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_large_population_draws_have_expected_mean_and_stddev(spark):
    draw = hypergeometric(expr("1000000L"), expr("10000L"), expr("500000L"), col("id"))
    mean, stddev = (
        spark.range(1000).select(draw.alias("n")).agg(avg("n"), std("n")).first()
    )
    assert mean == pytest.approx(5000, abs=6)
    assert stddev == pytest.approx(math.sqrt(5000 * 0.99 * 0.5), rel=0.1)
