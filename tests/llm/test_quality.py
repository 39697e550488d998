"""Test quality metrics against reference SQL, handcrafted documents and the sample labels."""

from random import Random
from statistics import fmean

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_documents, generate_text
from tests.support import (
    assert_equals_statement,
    index_by,
    collect_dicts,
    get_physical_plan,
    read_input_rows,
    write_tables,
)
from wardstone.llm import quality
from wardstone.llm.queries import quality_verdicts

# Each text is deliberately constructed to fail the rules listed in its key.
TEXTS_BY_REJECT_REASON = {
    "": generate_text(0, 50),
    "too_few_words": generate_text(1, 49),
    "repeated_words": generate_text(2, 29) + " again" * 31,
    "symbols": generate_text(3, 60) + "#######",
    "duplicate_lines": generate_text(4, 60) + "\nmenu\nhome\nmenu\nmenu",
    "word_length": generate_text(5, 60).replace(" ", "longersuffix "),
    "capitals": generate_text(6, 60).upper(),
    "few_letters": generate_text(7, 60).replace(" ", "1234 "),
    "insults": generate_text(8, 60) + " Stupid idiots! A trashcan is none.",
    "symbols,capitals": generate_text(9, 60).upper() + "$$$$$$$",
}


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.compute_quality_metrics(
        documents(spark, make_documents(*TEXTS_BY_REJECT_REASON.values()))
    )


def test_policy_reports_expected_reject_reasons(ledger):
    verdicts = (
        quality.apply_policy(ledger).select("doc_id", "rejected_by", "kept").collect()
    )
    assert sorted(verdicts) == [
        (i, reasons, not reasons) for i, reasons in enumerate(TEXTS_BY_REJECT_REASON)
    ]


def test_ablations_match_toggling_each_rule(ledger):
    policy = quality.PROSE_POLICY
    failures = [set(reasons.split(",")) for reasons in TEXTS_BY_REJECT_REASON]
    ablations = index_by(
        "rule", collect_dicts(quality.compute_rule_ablations(ledger, policy))
    )

    def count_passing(rules):
        return sum(not failed & rules for failed in failures)

    for rule in quality.RULES:
        delta = count_passing(set(policy.rules) ^ {rule}) - count_passing(
            set(policy.rules)
        )
        assert ablations[rule]["documents_decided"] == abs(delta) == 1
        assert ablations[rule]["documents_failing"] == sum(
            rule in failed for failed in failures
        )
        assert ablations[rule]["in_policy"] == (rule != "insults")
    overlap_ablations = index_by(
        "rule",
        collect_dicts(quality.compute_rule_ablations(ledger.filter("doc_id = 9"))),
    )
    assert overlap_ablations["symbols"]["always_with"] == ["capitals"]


def test_compares_policy_versions_from_metrics(ledger):
    changes = quality.compare_policies(
        ledger, quality.BASE_POLICY, quality.CURRENT_POLICY
    ).collect()
    assert {row[:3] for row in changes} == {
        (False, False, 2),
        (True, False, 7),
        (True, True, 1),
    }


def test_filter_preserves_columns_and_computes_metrics_once_without_udf_or_shuffle(
    spark,
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    filtered_df = quality.filter_by_policy(docs_df)
    assert filtered_df.collect() == [
        row for row in docs_df.collect() if (row.text or "").count(" ") >= 49
    ]
    assert not any(
        name in get_physical_plan(filtered_df)
        for name in ("Python", "Arrow", "Exchange")
    )
    assert get_physical_plan(filtered_df).count("imbecile") == 1
    assert quality.filter_by_policy(documents(spark, [])).collect() == []


def test_metrics_match_reference_sql_for_edge_case_and_repetitive_rows(spark, tmp_path):
    rng = Random(0)
    fragments = ["a", "b", "a\x01", "1", "|", " ", " ", " ", "\n", "\r\n", " "]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(300)]
    input_dir = write_tables(
        tmp_path, documents=make_documents(*texts) + EDGE_CASE_ROWS
    )
    verdicts_df = quality_verdicts(spark, input_dir)
    assert_equals_statement(
        verdicts_df[verdicts_df.columns[:7]], "base_quality_measurements", input_dir
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    text = " ".join(f"w{i}" for i in range(300_000)) + " w7 w8 w9"
    assert (
        quality.compute_quality_metrics(documents(spark, make_documents(text)))
        .first()
        .n_repeat_words
        == 6
    )


def test_verdicts_agree_with_sample_labels(spark, sample_dir):
    verdicts = index_by("doc_id", collect_dicts(quality_verdicts(spark, sample_dir)))
    labelled_rows = [
        label | verdicts[label["doc_id"]]
        for label in read_input_rows(sample_dir, "labels")
    ]
    clean_rows = [row for row in labelled_rows if row["quality"] and not row["toxic"]]
    assert fmean(row["kept"] for row in clean_rows if not row["base_failed"]) > 0.98
    assert fmean(row["kept"] for row in labelled_rows if not row["quality"]) < 0.05
