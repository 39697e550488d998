"""Tests for policy document jobs against a pure-Python reference implementation."""

import itertools
import json
from collections import Counter
from types import SimpleNamespace

import pytest
import yaml

from tests import awkward
from tests.example import make_use_request
from tests.support import (
    to_multiset,
    index_by,
    connect_duckdb,
    collect_dicts,
    read_output_rows,
    read_input_rows,
)
from wardstone.operators.policies import diff_deployed_rules
from wardstone.plans.audit import jobs as audit
from wardstone.plans.deployment import jobs as deployment
from wardstone.plans.inputs import load_current_policies
from wardstone.plans.policies import jobs
from wardstone.plans.statements import load_statement
from wardstone.sources.store import TableStore
from wardstone.sources.tables import read_table

MARKERS = ("apiVersion: policy.example/v1", "kind: DataPolicy", "spec:", "selector:")
ROUTE_KEYS = (
    "operations",
    "destinationSystems",
    "destinationJurisdictions",
    "consumerJurisdictions",
)


def get_at_path(value, path, expected_type):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is expected_type else None


def get_strings(value, path, normalize=str):
    return sorted(
        {
            normalize(entry)
            for entry in get_at_path(value, path, list) or ()
            if isinstance(entry, str)
        }
    )


def read(file_row):
    policy = SimpleNamespace(**file_row, id=None, version=None, tables=None)
    try:
        document = yaml.safe_load(policy.content or "")
    except (yaml.YAMLError, ValueError):
        document = None
    selected_tables = get_at_path(document, "spec.selector.tables", list)
    if not all(marker in (policy.content or "") for marker in MARKERS):
        policy.status = "missing_marker"
    elif not isinstance(document, dict):
        policy.status = "unreadable"
    elif not get_at_path(document, "metadata.name", str) or selected_tables is None:
        policy.status = "incomplete"
    else:
        policy.status, policy.spec = "valid", document["spec"]
        policy.id, policy.version = (
            get_at_path(document, f"metadata.{k}", str) for k in ("name", "version")
        )
        names = get_strings(
            policy.spec, "selector.tables", lambda name: name.strip().upper()
        )
        policy.tables = [name for name in names if name]
    return policy


def get_active_policies(files):
    valid_policies = sorted(
        (f for f in files if f.id), key=lambda f: (f.committed_at, f.file_id)
    )
    return list({policy.id: policy for policy in valid_policies}.values())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(folder):
    return [read(file_row) for file_row in read_input_rows(folder, "policy_files")]


@pytest.fixture(scope="module")
def current(files):
    return get_active_policies(files)


@pytest.fixture(scope="module")
def uses(current):
    return [
        (
            policy.id,
            table,
            f"{use_type}_use",
            use,
            get_at_path(policy.spec, "enforcementMode", str),
        )
        for policy in current
        for table, use_type in itertools.product(
            policy.tables, ("permitted", "prohibited")
        )
        for use in get_strings(policy.spec, f"meaningLayer.{use_type}Uses", str.lower)
    ]


@pytest.fixture(scope="module")
def routes(current):
    return [
        (
            *(policy.id, table, rule_number, *route),
            *(get_at_path(rule, key, str) for key in ("id", "effect")),
            get_at_path(policy.spec, "transferGovernance.defaultEffect", str),
            *(
                get_at_path(rule, key, bool) is True
                for key in ("requiresApproval", "requiresAnonymization")
            ),
        )
        for policy in current
        for table in policy.tables
        for rule_number, rule in enumerate(
            get_at_path(policy.spec, "transferGovernance.rules", list) or (), 1
        )
        for route in itertools.product(
            *(get_strings(rule, key, str.upper) for key in ROUTE_KEYS)
        )
    ]


@pytest.fixture(scope="module")
def deployed_uses(folder):
    query = f"""SELECT DISTINCT policy_id, full_table_name, rule_type, unnest(uses),
                                 enforcement_mode
                 FROM ({load_statement("typed_rules")}) WHERE rule_type LIKE '%_use'"""
    return connect_duckdb(folder).execute(query).fetchall()


def test_file_load_reports_statuses_and_current_versions(
    spark, folder, files, current, output
):
    expected = [
        (
            f.file_id,
            f.file_path,
            f.status,
            f.id,
            f.version,
            f.id and len(f.tables),
            f in current,
        )
        for f in files
    ]
    assert to_multiset(
        jobs.policy_file_load(spark, folder, output).collect()
    ) == to_multiset(expected)
    assert len(read_output_rows(spark, output, "current_policies")) == len(current)
    quarantine_counts = Counter(
        row["status"] for row in read_output_rows(spark, output, "quarantine")
    )
    assert quarantine_counts == Counter(f.status for f in files if not f.id)


def test_usage_rules(spark, folder, uses):
    assert uses and to_multiset(
        jobs.policy_usage_rules(spark, folder).collect()
    ) == to_multiset(uses)


def test_transfer_rules(spark, folder, routes):
    assert routes and to_multiset(
        jobs.policy_transfer_rules(spark, folder).collect()
    ) == to_multiset(routes)


def test_table_settings(spark, folder, current):
    def extract_settings(spec):
        masking = get_at_path(spec, "accessControl.masking", dict)
        meaning_layer = get_at_path(spec, "meaningLayer", dict)
        return (
            get_at_path(spec, "priority", int),
            get_at_path(spec, "classification.sensitivity", str),
            get_at_path(masking, "type", str),
            get_at_path(masking, "config.showFirst", int),
            get_at_path(masking, "config.showLast", int),
            get_at_path(masking, "config.maskChar", str),
            ",".join(get_strings(masking, "exemptRoles")),
            get_at_path(meaning_layer, "aiGovernance.allowTraining", bool),
            get_at_path(meaning_layer, "businessContext.owner", str),
            get_at_path(meaning_layer, "businessContext.steward", str),
            get_at_path(meaning_layer, "retention.period", str),
            get_at_path(meaning_layer, "retention.action", str),
            ",".join(get_strings(meaning_layer, "lineage.sources")),
        )

    expected = [
        (p.id, table, *extract_settings(p.spec)) for p in current for table in p.tables
    ]
    assert to_multiset(
        jobs.flatten_policy_table_settings(spark, folder).collect()
    ) == to_multiset(expected)


def test_diff_against_deployed_rules(spark, folder, uses, routes, deployed_uses):
    def make_transfer_key(policy_id, table, effect, route):
        return policy_id, table, "transfer", "|".join([effect or "", *route])

    route_columns = (
        "operations",
        "destination_systems",
        "destination_jurisdictions",
        "consumer_jurisdictions",
    )
    policy_keys = {use[:4] for use in uses} | {
        make_transfer_key(*r[:2], r[8], r[3:7]) for r in routes
    }
    deployed_keys = {use[:4] for use in deployed_uses} | {
        make_transfer_key(
            row["policy_id"], row["full_table_name"], row["effect"], route
        )
        for row in read_input_rows(folder, "deployed_rules")
        for route in itertools.product(
            *(get_strings(row, name, str.upper) for name in route_columns)
        )
        if row["rule_type"] == "transfer"
    }
    expected = [(*key, "policy_only") for key in policy_keys - deployed_keys]
    expected += [(*key, "deployed_only") for key in deployed_keys - policy_keys]
    assert to_multiset(
        jobs.policy_serving_diff(spark, folder).collect()
    ) == to_multiset(expected)


def test_compiled_rules_match_policy_documents(spark, folder, current, output):
    jobs.compile_policy_rules(spark, folder, output)
    compiled_df = TableStore(spark, output).table("deployed_rules").read()
    assert compiled_df.dtypes == read_table(spark, folder, "deployed_rules").dtypes
    assert diff_deployed_rules(
        load_current_policies(spark, folder), compiled_df
    ).isEmpty()

    rules_by_id = index_by("rule_id", collect_dicts(compiled_df))
    training_prohibitions = set()
    for row in rules_by_id.values():
        policy_table_key = (row["policy_id"], row["full_table_name"])
        instruction = rules_by_id[row["instruction_id"] or row["rule_id"]]
        assert instruction["rule_type"] == "instruction"
        assert row["priority"] in ("medium", "high", "critical")
        assert 40 <= 100 * row["weight"] <= 95
        assert (
            instruction["policy_id"],
            instruction["full_table_name"],
        ) == policy_table_key
        if json.loads(row["rule_data"] or "{}").get("allowTraining") is False:
            training_prohibitions.add(policy_table_key)
    assert training_prohibitions == {
        (policy.id, table)
        for policy in current
        for table in policy.tables
        if get_at_path(policy.spec, "meaningLayer.aiGovernance.allowTraining", bool)
        is False
    }


def test_serving_tables_reload_is_idempotent(
    spark, folder, current, uses, deployed_uses, output
):
    reloaded_tables = {table for policy in current for table in policy.tables}
    rows = [(*use, "reloaded") for use in uses]
    rows += [(*use, "kept") for use in deployed_uses if use[1] not in reloaded_tables]
    expected = to_multiset(
        (table, policy_id, *rest) for policy_id, table, *rest in rows
    )
    for _ in range(2):
        assert (
            to_multiset(
                deployment.serving_tables_reload(spark, folder, output).collect()
            )
            == expected
        )


def test_resolves_policy_versions_as_of_request_time(spark, folder, files, current):
    requests_by_id = {
        r["request_id"]: r for r in read_input_rows(folder, "access_requests")
    }
    expected = []
    for request_id, request in requests_by_id.items():
        if request["kind"] == "authorization":
            active_policies = get_active_policies(
                f for f in files if f.committed_at <= request["requested_at"]
            )
            matching_policies = [
                p
                for p in active_policies
                if (request["table_name"] or "").strip().upper() in p.tables
            ]
            rows = [
                (request_id, p.id, p.file_id, p.version, p in current)
                for p in matching_policies
            ]
            expected += rows or [(request_id, None, None, None, None)]
    assert to_multiset(
        audit.policy_version_as_of(spark, folder).collect()
    ) == to_multiset(expected)


def test_loads_policy_files_from_directory(spark, tmp_path):
    (tmp_path / "care.yaml").write_text(awkward.POLICIES[-1])
    (row,) = jobs.policy_file_load(spark, "/nowhere", documents=str(tmp_path)).collect()
    assert row[2:] == ("valid", "care", "2", 2, True)
