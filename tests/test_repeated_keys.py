"""Tests that duplicate JSON keys resolve to the last value, even with default session config."""

import pytest

from tests.example import make_response
from wardstone.plans.responses.jobs import normalize_responses


@pytest.fixture
def fresh(spark):
    session = spark.newSession()
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    return session


def test_normalize_responses_keeps_last_value_for_duplicate_key(fresh, example_with):
    recorded_responses = [
        make_response(1, '{"data": {"decision": "allow", "decision": "deny"}}')
    ]
    (row,) = normalize_responses(
        fresh, example_with(recorded_responses=recorded_responses)
    ).collect()
    assert row.decision == "DENY"
