"""Inputs shared by several jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardstone.functions.request import AUTHORIZATION, QUERY
from wardstone.operators import decision_log, replies
from wardstone.operators import offline as offline_mode
from wardstone.operators.decide import Decider, decide
from wardstone.operators.explanations import decide_and_explain
from wardstone.operators.policies import current_policies
from wardstone.operators.rulebook import Rulebook
from wardstone.operators.snapshots import Snapshot
from wardstone.sources.policy_documents import parse_policies
from wardstone.sources.schemas import SCHEMAS
from wardstone.sources.store import TableStore
from wardstone.sources.tables import create_literal_df, read_requests, read_table


def build_decider(
    spark: SparkSession, data_dir: str, *, offline: bool = False
) -> Decider:
    """Return a decider that uses the deployed rules, or the offline decider, which reads none."""
    if offline:
        return offline_mode.decide
    return partial(decide, rulebook=Rulebook.load(spark, data_dir))


def build_explaining_decider(spark: SparkSession, data_dir: str) -> Decider:
    """Return a decider that uses the deployed rules and adds each decision's ``explanation``."""
    return partial(decide_and_explain, snapshot=Snapshot.load(spark, data_dir))


def load_decidable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged table authorization and SQL query requests."""
    return read_requests(spark, data_dir, AUTHORIZATION, QUERY)


def create_requests(spark: SparkSession, *requests: Mapping[str, object]) -> DataFrame:
    """Create a DataFrame of job-generated requests with the ``access_requests`` schema."""
    return create_literal_df(spark, requests, SCHEMAS["access_requests"])


def evidence(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Load past decisions by evidence id, from the store at ``log_path`` or recorded responses."""
    if log_path:
        return decision_log.by_evidence(
            decision_log.open_log(TableStore(spark, log_path))
        )
    responses_df = read_table(spark, data_dir, "recorded_responses")
    return replies.by_evidence(replies.parse_valid_replies(responses_df))


def load_parsed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse every version of every policy document."""
    return parse_policies(read_table(spark, data_dir, "policy_files"))


def load_current_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current version of each parsed policy document."""
    return current_policies(load_parsed_policies(spark, data_dir))
