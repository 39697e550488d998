"""Idempotent merges of micro-batches into stored tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from wardstone.functions import reply, request, verdicts
from wardstone.functions.times import hour_start
from wardstone.operators import decision_log
from wardstone.operators.decide import Decider
from wardstone.operators.joins import (
    deduplicate_requests,
    join_by_request,
    lookup,
    union_by_name,
)
from wardstone.operators.replies import parse_replies
from wardstone.operators.reviews import PENDING, missing_attestations, reviewed_status
from wardstone.sources.store import TableStore, run_concurrently


class HourlyCounts:
    """Decision counts per hour and table, stored as one set of increments per decision log run.

    The log records each request once and each run is counted once, so late data, retries and
    replayed batches are handled correctly without recomputing any hour.
    """

    KEY = ("hour_start", "table_name", "decision")
    SCHEMA = """hour_start timestamp_ntz, table_name string, decision string, run_no int,
                requests bigint"""

    def __init__(self, store: TableStore) -> None:
        self.log = decision_log.open_log(store)
        self.counts = store.table("hourly_counts")

    def merge(self, requests: DataFrame, decide: Decider) -> None:
        """Merge a batch of table access requests and count any runs missed after an interruption."""
        decision_log.append_new(self.log, requests, decide)
        log_df = decision_log.read_log(self.log).withColumn(
            "hour_start", hour_start("requested_at")
        )
        if self.counts.exists():
            last_counted_run = (
                self.counts.read(self.SCHEMA).agg(F.max("run_no")).first()[0]
            )
            log_df = log_df.filter(col("run_no") > (last_counted_run or 0))
        self.counts.append(
            log_df.groupBy(*self.KEY, "run_no").agg(count("*").alias("requests"))
        )

    def read(self) -> DataFrame:
        """Return the total request count per hour, table and decision."""
        increments = self.counts.read(self.SCHEMA)
        return increments.groupBy(*self.KEY).agg(F.sum("requests").alias("requests"))


class ReviewPairs:
    """Incremental join of conditional requests to on-time reviews, regardless of arrival order.

    Both sides are persisted on arrival. New requests are joined to all reviews received so far,
    and new reviews to requests from earlier batches. Rows written twice are deduplicated on read.
    """

    QUEUED = "request_id string, reviewer_queue string"
    PAIRS = "review_id string, request_id string, status string"

    def __init__(self, store: TableStore, wait_days: int) -> None:
        self.requests = store.table("conditional_requests")
        self.reviews = store.table("reviews")
        self.pairs = store.table("pairs")
        self.wait_days = wait_days

    def merge(
        self, requests: DataFrame, reviews: DataFrame, decide: Decider, batch_no: int
    ) -> None:
        """Merge one micro-batch of requests and reviews."""
        columns = (
            "request_id",
            "requested_at",
            "reviewer_queue",
            "required_attestations",
        )
        decisions = decide(requests, by_sql=request.is_query(), keep=columns)
        conditional_df = decisions.filter(col("decision") == verdicts.CONDITIONAL)
        batch_no_expr = f"bigint({batch_no}) AS batch_no"
        requests = conditional_df.selectExpr(
            *columns, "date(requested_at) AS day", batch_no_expr
        )
        reviews = reviews.selectExpr("*", "date(reviewed_at) AS day", batch_no_expr)
        run_concurrently(
            self.pairs.spark,
            partial(self.requests.append, requests),
            partial(self.reviews.append, reviews),
        )
        all_requests = self.requests.read(requests.schema)
        all_reviews = self.reviews.read(reviews.schema)
        is_new = col("batch_no") == batch_no
        new_requests = all_requests.filter(is_new)
        new_reviews = all_reviews.filter(is_new)
        join_inputs = [(new_requests, new_reviews)]
        if batch_no > 0:
            join_inputs.append(
                (new_requests, all_reviews.filter(~is_new & self._near(new_requests)))
            )
            join_inputs.append(
                (all_requests.filter(~is_new & self._near(new_reviews)), new_reviews)
            )
        self.pairs.append(union_by_name(self._pair(*sides) for sides in join_inputs))

    def read(self) -> DataFrame:
        """Return all request-review pairs, plus one pending row per unmatched request."""
        requests = deduplicate_requests(
            self.requests.read(self.QUEUED), "reviewer_queue"
        )
        pairs = self.pairs.read(self.PAIRS).distinct()
        unmatched = join_by_request(requests, deduplicate_requests(pairs), "left_anti")
        return (
            lookup(pairs, requests, ["request_id"], "inner")
            .unionByName(
                unmatched.withColumn("status", lit(PENDING)), allowMissingColumns=True
            )
            .select("request_id", "review_id", "reviewer_queue", "status")
        )

    def _pair(self, requests: DataFrame, reviews: DataFrame) -> DataFrame:
        unique_requests = deduplicate_requests(
            requests, "requested_at", "required_attestations"
        )
        deadline = col("requested_at") + timedelta(days=self.wait_days)
        missing = missing_attestations("required_attestations", "controls_attested")
        return (
            lookup(reviews, unique_requests, ["request_id"], "inner")
            .filter(col("reviewed_at").between(col("requested_at"), deadline))
            .select(
                "review_id",
                "request_id",
                reviewed_status("decision", missing).alias("status"),
            )
        )

    def _near(self, df: DataFrame) -> Column:
        """Build a filter for the date range of ``df``, extended by ``wait_days`` on each side.

        This lets the scan skip files outside the range.
        """
        start, end = df.agg(
            F.min("day") - self.wait_days, F.max("day") + self.wait_days
        ).first()
        return col("day").between(start, end)


class EvidenceLog:
    """The latest reply and total reply count per evidence ID.

    Each batch appends its own partial aggregates without reading the table, so merge cost doesn't
    grow with table size. A replayed batch supersedes its own rows; reads aggregate across batches.
    """

    SCHEMA = """evidence_id string, log_id bigint, logged_at timestamp_ntz, tool_name string,
                decision string, times_logged bigint, batch_no bigint"""

    def __init__(self, store: TableStore) -> None:
        self.evidence = store.table("evidence")
        self.quarantine = store.table("evidence_quarantine")

    def merge(self, responses: DataFrame, batch_no: int) -> None:
        """Merge a batch of raw replies, quarantining those without an evidence ID."""
        parsed_df = parse_replies(responses).withColumn(
            "evidence_id", reply.gate_evidence_id()
        )
        valid_df = parsed_df.filter("evidence_id IS NOT NULL").select(
            "evidence_id",
            "log_id",
            "logged_at",
            "tool_name",
            reply.decision_label().alias("decision"),
            expr("bigint(1) AS times_logged"),
            expr(f"bigint({batch_no}) AS batch_no"),
        )
        invalid_df = parsed_df.filter("evidence_id IS NULL").select(*responses.columns)
        run_concurrently(
            self.evidence.spark,
            partial(self.evidence.append, self._folded(valid_df, "batch_no")),
            partial(self.quarantine.append, invalid_df),
        )

    def read(self) -> DataFrame:
        """Return the current lookup table, with one row per evidence ID."""
        return self._folded(self.evidence.read(self.SCHEMA))

    def compact(self) -> None:
        """Compact all batches into one, except the latest, which may still be replayed."""
        evidence_df = self.evidence.read(self.SCHEMA)
        last_batch = evidence_df.agg(F.max("batch_no")).first()[0] or 0
        merged_df = evidence_df.withColumn(
            "batch_no", greatest("batch_no", lit(last_batch - 1))
        )
        self.evidence.replace(self._folded(merged_df, "batch_no"))

    @staticmethod
    def _folded(df: DataFrame, *group_keys: str) -> DataFrame:
        fields = (
            f"latest.{name}"
            for name in ("log_id", "logged_at", "tool_name", "decision")
        )
        return (
            df.groupBy("evidence_id", *group_keys)
            .agg(
                expr("max((logged_at, log_id, tool_name, decision)) AS latest"),
                F.sum("times_logged").alias("times_logged"),
            )
            .select("evidence_id", *fields, "times_logged", *group_keys)
        )
