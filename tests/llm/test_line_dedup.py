"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import collect_list, shiftright, xxhash64

from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    document,
    documents,
    make_documents,
    split_words,
)
from tests.support import get_physical_plan, override_spark_conf
from wardstone.llm import frames, line_prefixes
from wardstone.llm.line_dedup import remove_similar_lines
from wardstone.sources.store import stage


def brute_force_dedup(texts, similarity):
    numerator, denominator = Fraction(str(similarity)).as_integer_ratio()
    seen = set()
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            words = frozenset(split_words(line))
            if not words or not any(
                len(words & prev) * denominator >= len(words | prev) * numerator
                for prev in seen
            ):
                kept_lines.append(line)
            seen.add(words)
        yield "\n".join(kept_lines)


def generate_near_duplicate_lines(seed, count):
    """Generate base lines of 1 to 60 words and many variants with words dropped and added."""
    rng, lines = Random(seed), []

    def generate_words(n_words):
        return [f"w{int(3000 ** rng.random())}" for _ in range(n_words)]

    for _ in range(count):
        if lines and rng.random() < 0.8:
            base = rng.choice(lines)
            edit_limit = len(base) // 4 + 2
            kept_words = rng.sample(base, max(1, len(base) - rng.randrange(edit_limit)))
            lines.append(kept_words + generate_words(rng.randrange(edit_limit)))
        else:
            lines.append(generate_words(rng.choice([1, 2, 4, 5, 9, 10, 20, 60])))
    return [" ".join(line) for line in rng.sample(lines, count)]


@pytest.mark.parametrize(
    ("similarity", "crowd"), [(0.8, 64), (0.8, 1), (0.8, 10**6), (0.55, 6)]
)
def test_dedup_matches_brute_force_for_each_join_strategy(spark, similarity, crowd):
    lines = generate_near_duplicate_lines(crowd, 1500)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    result = remove_similar_lines(
        documents(spark, make_documents(*texts)), similarity, crowd=crowd
    )
    rows = sorted(result.select("doc_id", "text", "n_removed_lines").collect())
    assert [row.text for row in rows] == list(brute_force_dedup(texts, similarity))
    assert 200 < sum(row.n_removed_lines for row in rows) < 1300


@pytest.mark.parametrize(("similarity", "crowd"), [(0.8, 4), (0.55, 64)])
def test_arrow_path_matches_brute_force_with_small_batches(
    spark, monkeypatch, similarity, crowd
):
    monkeypatch.setattr(line_prefixes, "ENTRIES_PER_RANGE", 8)
    texts = [
        line.replace("w1", "é" * 11).replace("w2", "sevenby")
        for line in generate_near_duplicate_lines(0, 900)
    ]
    texts += [f"a b c d e f g h x{i}" for i in range(300)]
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}
    ):
        docs = documents(spark, make_documents(*texts))
        result = remove_similar_lines(docs, similarity, crowd=crowd, native=False)
    rows = sorted(result.select("doc_id", "text").collect())
    assert [row.text for row in rows] == list(brute_force_dedup(texts, similarity))


@pytest.mark.parametrize("native", [False, True])
def test_detects_short_and_long_duplicates_at_similarity_threshold(spark, native):
    texts = []
    for n_shared in range(1, 200):
        for n_unique in {0, n_shared // 8, n_shared // 4}:
            shared_words = [f"{n_shared}-{n_unique}-{i}" for i in range(n_shared)]
            for prefix, count in (
                ("x", n_unique),
                ("y", n_shared // 4 - n_unique),
                ("z", n_shared // 4 + 1),
            ):
                texts.append(
                    " ".join(
                        shared_words
                        + [f"{prefix}{word}" for word in shared_words[:count]]
                    )
                )
    result = remove_similar_lines(
        documents(spark, make_documents(*texts)), native=native
    )
    rows = sorted(result.select("doc_id", "text").collect())
    assert [row.text for row in rows] == [
        "" if i % 3 == 1 else text for i, text in enumerate(texts)
    ]


def test_false_positive_candidate_pairs_are_not_staged(spark, monkeypatch):
    rng, staged_dfs, plans = Random(0), [], []

    def stage_spy(df):
        plans.append(get_physical_plan(df))
        staged_dfs.append(stage(df))
        return staged_dfs[-1]

    monkeypatch.setattr(frames, "stage", stage_spy)
    texts = [" ".join(f"w{n}" for n in rng.sample(range(600), 30)) for _ in range(3000)]
    result = remove_similar_lines(documents(spark, make_documents(*texts)))
    assert [
        row.text for row in sorted(result.select("doc_id", "text").collect())
    ] == texts
    # Allow one row per distinct word, per line and per document, but none for candidate pairs.
    assert sum(df.count() for df in staged_dfs) <= 600 + 2 * len(texts)
    assert not any(name in plan for plan in plans for name in ("Python", "InArrow"))


@pytest.mark.parametrize(
    ("similarity", "crowd"), [(0.8, 64), (0.8, 1), (0.8, 10**6), (0.55, 6)]
)
def test_native_path_matches_brute_force_without_python_udfs(
    spark, monkeypatch, similarity, crowd
):
    plans = []
    texts = generate_near_duplicate_lines(crowd, 1500)
    monkeypatch.setattr(
        frames, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    docs = documents(spark, make_documents(*texts))
    result = remove_similar_lines(docs, similarity, crowd=crowd, native=True)
    rows = sorted(result.select("doc_id", "text").collect())
    assert [row.text for row in rows] == list(brute_force_dedup(texts, similarity))
    assert not any(name in plan for plan in plans for name in ("Python", "InArrow"))


def test_preserves_blank_lines_without_per_line_regex(spark, monkeypatch):
    plans = []
    blank_lines = "\n \n\t\n\v\n\f\n\r\n \t\v\f\r"
    monkeypatch.setattr(
        frames, "stage", lambda df: plans.append(get_physical_plan(df)) or stage(df)
    )
    text = f"\xa0\n\x00\n\x1c\n \t \n{blank_lines}"
    result = remove_similar_lines(documents(spark, make_documents(text, text)))
    rows = sorted(result.select("doc_id", "text", "n_removed_lines").collect())
    assert rows == [(0, text, 0), (1, blank_lines, 4)]
    assert not any("RLIKE" in plan for plan in [*plans, get_physical_plan(result)])


def test_words_with_colliding_hashes_remain_distinct(spark):
    words_df = spark.range(100_000).selectExpr("concat('w', id) AS word")
    buckets_df = words_df.groupBy(shiftright(xxhash64("word"), 36)).agg(
        collect_list("word")
    )
    word_a, word_b = (
        buckets_df.toDF("token", "words").filter("size(words) = 2").first().words
    )
    texts = [
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
        f"{word_a} d",
        f"{word_b} d",
    ]
    result = remove_similar_lines(documents(spark, make_documents(*texts))).select(
        "doc_id", "text"
    )
    assert [row.text for row in sorted(result.collect())] == [texts[0], "", *texts[2:]]


def test_dedups_large_buckets_with_long_words_across_small_batches(
    spark, monkeypatch, request
):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    request.addfinalizer(lambda: spark.conf.unset(conf_key))
    spark.conf.set(conf_key, 20)
    monkeypatch.setattr(line_prefixes, "ENTRIES_PER_RANGE", 8)
    texts = [
        line.replace("w1", "é" * 11).replace("w2", "sevenby")
        for line in generate_near_duplicate_lines(0, 900)
    ]
    texts += [f"a b c d e f g h x{i}" for i in range(300)]
    result = remove_similar_lines(documents(spark, make_documents(*texts)), crowd=4)
    rows = sorted(result.select("doc_id", "text").collect())
    assert [row.text for row in rows] == list(brute_force_dedup(texts, 0.8))


def test_multi_pass_pruning_finds_all_matches_in_large_bucket_without_base_line(spark):
    rng = Random(0)

    def make_variant(i):
        changed_positions = rng.sample(range(10), 1 + i % 2)
        return " ".join(
            f"x{i}-{n}" if n in changed_positions else f"w{n}" for n in range(10)
        )

    texts = [make_variant(i) for i in range(1200)]
    result = remove_similar_lines(documents(spark, make_documents(*texts))).select(
        "doc_id", "text"
    )
    assert [row.text for row in sorted(result.collect())] == list(
        brute_force_dedup(texts, 0.8)
    )


@pytest.mark.parametrize("native", [False, True])
def test_handles_known_examples_templated_lines_and_edge_cases(spark, native):
    templated_lines = [
        f"posted by user{i} on day{i} in the general section of it" for i in range(300)
    ]
    cases = [
        ("a b c d\n\n a  b c d e\r\nb c d e f a\n", "a b c d\n\n"),
        ("a b c x\nA B C D\n \nd c b a a", "a b c x\nA B C D\n "),
        ("a b c d", ""),
        ("\n".join(templated_lines),) * 2,
    ]
    same_id_rows = [document(7, "tied id", source) for source in ("a", "b")]
    docs = documents(
        spark,
        make_documents(*(before for before, _ in cases))
        + EDGE_CASE_ROWS
        + same_id_rows,
    )
    result = remove_similar_lines(docs, native=native)
    assert result.columns == [*docs.columns, "n_removed_lines"]

    rows = result.collect()
    expected = [(i, after) for i, (_, after) in enumerate(cases)] + [
        (7, "tied id"),
        (7, ""),
    ]
    expected += [(row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert sum(row.n_removed_lines for row in rows) == 5
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


@pytest.mark.parametrize("native", [False, True])
def test_empty_input_returns_no_rows(spark, native):
    assert remove_similar_lines(documents(spark, []), native=native).collect() == []


def test_rejects_unsupported_similarity_threshold(spark):
    with pytest.raises(ValueError):
        remove_similar_lines(documents(spark, []), 0.5)
