"""Apply transfer rules to export requests and to rows staged for export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    upper,
    when,
)

from wardstone.functions import request, routing, verdicts
from wardstone.functions.masking import partial_mask, redact
from wardstone.functions.text import first_match, zero_if_null
from wardstone.operators.decide import authorize
from wardstone.operators.joins import lookup
from wardstone.operators.reviews import latest_reviews, verdict
from wardstone.operators.rulebook import (
    DENIES_BY_DEFAULT,
    ROUTE,
    TABLE,
    Rulebook,
    aggregate_route_rules,
)

RELEASED = "outcome = 'released'"

# A route that no conditional rule covers needs both approval and anonymization.
_UNLISTED = "route_conditional IS NOT TRUE"

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

OUTCOMES = (
    ("_route IS NULL", "needs_context"),
    (f"route_denied OR {_UNLISTED} AND _denied_by_default", "denied"),
    (f"({_UNLISTED} OR requires_approval) AND approved IS NULL", "held"),
    ("true", "released"),
)


def authorize_transfers(requests: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return each export request with its decision, route and matching transfer rules."""
    exports = requests.filter(request.operation_is("export")).withColumns(
        {
            TABLE: request.table(),
            "destination_system": col("destination.system"),
            "destination_jurisdiction": col("destination.jurisdiction"),
        }
    )
    decisions = authorize(exports, rulebook, ["request_id", TABLE, *ROUTE])
    route_rules = aggregate_route_rules(rulebook.transfer_rules).select(
        TABLE, "route", "matched_rules", "rule_id"
    )
    with_route = decisions.withColumn("route", request.route(*ROUTE))
    return lookup(with_route, route_rules, [TABLE, "route"]).select(
        "request_id",
        "decision",
        zero_if_null("matched_rules").alias("matched_rules"),
        "rule_id",
        verdicts.transfer_conditions().alias("conditions"),
        routing.route_decision("use_action").alias("action_type"),
        *ROUTE,
        verdicts.evidence_id("request_id").alias("evidence_id"),
    )


def with_outcome(staged: DataFrame, rules: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the export ``outcome`` and the ``anonymized`` flag to each staged row.

    ``rules`` must contain only the staged table's rules. A batch is approved if its latest review
    is an approval.
    """
    batch_reviews = latest_reviews(
        reviews.select("request_id", "reviewed_at", "review_id", "decision")
    )
    approved_batches = batch_reviews.filter(
        verdict("decision") == "approve"
    ).selectExpr("request_id AS export_batch_id", "true AS approved")
    with_route = staged.withColumn("_route", request.route(*ROUTE))
    with_rules = lookup(
        with_route, aggregate_route_rules(rules), {"route": "_route"}
    ).withColumn(
        "_denied_by_default", lit(not rules.filter(DENIES_BY_DEFAULT).isEmpty())
    )
    return (
        lookup(with_rules, approved_batches, ["export_batch_id"])
        .withColumn("outcome", first_match(OUTCOMES))
        .withColumn(
            "anonymized",
            expr(f"{RELEASED} AND ({_UNLISTED} OR requires_anonymization)"),
        )
        .select(*staged.columns, "outcome", "anonymized")
    )


def anonymize_identities(df: DataFrame) -> DataFrame:
    """Anonymize names and emails where required, and set them to null in unreleased rows."""
    masked_columns = {
        "customer_name": redact("customer_name"),
        "email": partial_mask("email", visible_domain=True),
    }
    return df.withColumns(
        {
            name: first_match([("anonymized", masked_value), (RELEASED, col(name))])
            for name, masked_value in masked_columns.items()
        }
    )


def with_row_digest(df: DataFrame, secret: str) -> DataFrame:
    """Add a ``row_digest`` of all staged values to released rows, since ids are not unique.

    The secret prevents a recipient from using the digest to verify a guessed identity.
    """
    row_json = to_json(
        struct(*df.drop("outcome", "anonymized").columns), _TIMESTAMP_OPTIONS
    )
    digest = when(expr(RELEASED), sha2(concat(lit(secret), row_json), 256))
    return df.withColumn("row_digest", digest)


def filter_unsent_rows(released: DataFrame, sent: DataFrame) -> DataFrame:
    """Return released rows that have not been sent yet, ignoring changes in anonymization.

    Duplicates are preserved: a row staged three times and sent once is returned twice. A row sent
    without a digest excludes all rows with the same ids and route.
    """
    join_keys = ["export_id", "export_batch_id", "customer_id", *ROUTE]
    sent_without_digest = (
        sent.filter("row_digest IS NULL").select(*join_keys).distinct()
    )
    released = lookup(
        released, sent_without_digest, join_keys, "left_anti", nulls_match=True
    )
    unsent_digests = released.select("row_digest").exceptAll(sent.select("row_digest"))
    deduplicated = released.dropDuplicates(["row_digest"])
    return lookup(unsent_digests, deduplicated, ["row_digest"], "inner").select(
        *released.columns
    )


def build_manifest(df: DataFrame) -> DataFrame:
    """Count rows and distinct customers by batch, route, outcome and anonymization flag."""
    route_columns = (upper(name).alias(name) for name in ROUTE)
    return df.groupBy("export_batch_id", *route_columns, "outcome", "anonymized").agg(
        count("*").alias("row_count"),
        count_distinct("customer_id").alias("customer_count"),
    )
