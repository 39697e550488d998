"""Test loading governed data and serving tables, and removing tables from governance."""

from pathlib import Path

import pytest

from tests import awkward
from tests.example import CUSTOMERS
from tests.support import (
    to_multiset,
    index_by,
    collect_dicts,
    read_report,
    read_output_rows,
    read_input_rows,
)
from wardstone.operators.history import find_changed_decisions
from wardstone.operators.rulebook import Rulebook
from wardstone.plans.deployment import jobs
from wardstone.plans.responses import jobs as responses
from wardstone.sources.csv_files import read_csv, write_csv
from wardstone.sources.schemas import GOVERNED_TABLES
from wardstone.sources.store import TableStore
from wardstone.sources.tables import read_table


def export_csv(spark, input_dir, target_dir):
    for name in GOVERNED_TABLES:
        write_csv(read_table(spark, input_dir, name), f"{target_dir}/{name}.csv")
    return str(target_dir)


def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, awkward_dir, tmp_path, output
):
    profile_df = jobs.governed_data_load(
        spark, export_csv(spark, awkward_dir, tmp_path), output
    )
    expected = []
    for name in GOVERNED_TABLES:
        rows = [
            {k: None if v == "" else v for k, v in r.items()}
            for r in read_input_rows(awkward_dir, name)
        ]
        assert to_multiset(
            r.values() for r in read_output_rows(spark, output, name)
        ) == to_multiset(r.values() for r in rows)
        for column, data_type in read_table(spark, awkward_dir, name).dtypes:
            values = [row[column] for row in rows if row[column] is not None]
            total_length = sum(map(len, values)) if data_type == "string" else None
            expected.append(
                (
                    name,
                    column,
                    len(rows),
                    len(rows) - len(values),
                    len(set(values)),
                    total_length,
                )
            )
    assert to_multiset(profile_df.collect()) == to_multiset(expected)


def test_read_csv_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("email,name\na@mail.example,Ada\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "name string, email string").collect()


def test_serving_tables_load_is_idempotent(spark, example_dir, output, caplog):
    names = ["tables", "columns", "meaning", "instructions"]
    names += ["usage_rules", "transfer_rules", "validation_rules"]

    def run_load():
        jobs.serving_tables_load(spark, example_dir, output)
        return {name: read_output_rows(spark, output, name) for name in names}

    first_run = run_load()
    assert run_load() == first_run
    assert [len(first_run[name]) for name in names] == [4, 10, 4, 1, 5, 5, 0]
    assert [
        row["column_name"] for row in first_run["columns"] if row["visible_domain"]
    ] == ["EMAIL"]
    assert read_report(spark, output, "missing_rule_types") == [
        {"rule_type": "column_masking"}
    ]
    assert "column_masking" in caplog.text


def test_serving_tables_and_raw_rules_produce_same_decisions(spark, sample_dir, output):
    jobs.serving_tables_load(spark, sample_dir, output)
    rulebooks = (
        Rulebook.load(spark, sample_dir),
        Rulebook.served(TableStore(spark, output)),
    )
    requests_df = read_table(spark, sample_dir, "access_requests")
    assert find_changed_decisions(requests_df, *rulebooks, "served").isEmpty()


def test_cleanup_preserves_unrelated_rows_and_input_tables(spark, awkward_dir, output):
    def run_cleanup():
        return index_by(
            "store_name",
            collect_dicts(
                jobs.serving_tables_cleanup(
                    spark, awkward_dir, output, tables=[CUSTOMERS]
                )
            ),
        )

    original_rules = read_input_rows(awkward_dir, "deployed_rules")
    first_run = run_cleanup()
    second_run = run_cleanup()
    assert all(row["rows_removed"] > 0 for row in first_run.values())
    for name, row in second_run.items():
        assert (row["rows_removed"], row["rows_after"]) == (
            0,
            first_run[name]["rows_after"],
        )
    remaining_rules = [
        row for row in original_rules if row["full_table_name"] != CUSTOMERS
    ]
    assert index_by(
        "rule_id", read_output_rows(spark, output, "deployed_rules")
    ) == index_by("rule_id", remaining_rules)
    assert read_input_rows(awkward_dir, "deployed_rules") == original_rules


def read_quarantined_replies(spark, output_dir):
    rows = read_output_rows(spark, output_dir, "responses")
    return [row["unreadable"] for row in rows if row["intake"] == "quarantine"]


def test_every_response_is_normalized_or_quarantined(spark, awkward_dir, output):
    normalized_count = responses.normalize_responses(spark, awkward_dir, output).count()
    quarantined_count = len(read_quarantined_replies(spark, output))
    assert normalized_count + quarantined_count == len(
        awkward.TABLES["recorded_responses"]
    )
    responses.check_response_quality(spark, awkward_dir, output)
    problem_counts = index_by("problem", read_report(spark, output, "problem_counts"))
    assert problem_counts["unreadable"]["count"] == quarantined_count


def test_normalizes_standalone_response_files(spark, tmp_path, output):
    responses_dir = tmp_path / "replies"
    responses_dir.mkdir()
    # Synthetic responses; the second is deliberately truncated.
    (responses_dir / "whole.json").write_text(
        '{\n  "data": {"decision": {"decision": "deny"}}\n}'
    )
    (responses_dir / "cut.json").write_text('{"data": {')
    normalized_df = responses.normalize_responses(
        spark, "/nowhere", output, files=str(responses_dir)
    )
    assert [row.decision for row in normalized_df.collect()] == ["DENY"]
    (quarantined,) = read_quarantined_replies(spark, output)
    assert quarantined["file_path"].endswith("cut.json")
