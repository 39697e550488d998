"""A small, well-formed example deployment for tests. All data is synthetic."""

import json
from datetime import datetime
from decimal import Decimal

CUSTOMERS = "HUB.MAIN.CUSTOMERS"
TICKETS = "HUB.MAIN.SUPPORT_TICKETS"
EVENTS = "HUB.MAIN.PRODUCT_USAGE_EVENTS"
EXPORTS = "HUB.MAIN.CUSTOMER_EXPORTS"

NOON = datetime(2026, 5, 4, 12)

ROLLUP_SQL = f"SELECT region, SUM(arr) AS arr FROM {CUSTOMERS} GROUP BY region"
DETAIL_SQL = f"SELECT customer_id, email FROM {CUSTOMERS}"


def table(name, **fields):
    database, schema, short_name = name.split(".")
    name_fields = {
        "database_name": database,
        "schema_name": schema,
        "table_name": short_name,
    }
    return {"full_table_name": name, **name_fields, **fields}


def make_column(table_name, name, masking_type=None, **fields):
    masking_fields = {"masking_type": masking_type, "is_pii": bool(masking_type)}
    return {
        "full_table_name": table_name,
        "column_name": name,
        **masking_fields,
        **fields,
    }


def make_rule(
    rule_id, table_name, rule_type, data=None, mode="enforce", weight="0.50", **fields
):
    return {
        "rule_id": rule_id,
        "full_table_name": table_name,
        "rule_type": rule_type,
        "policy_id": "house-rules",
        "enforcement_mode": mode,
        "weight": weight and Decimal(weight),
        "rule_data": json.dumps(data) if isinstance(data, dict) else data,
        **fields,
    }


def make_transfer_rule(rule_id, table_name, effect, systems, **fields):
    defaults = {
        "operations": ["EXPORT"],
        "destination_systems": systems,
        "destination_jurisdictions": ["US"],
        "consumer_jurisdictions": ["EU", "US"],
    }
    return make_rule(
        rule_id, table_name, "transfer", effect=effect, **defaults | fields
    )


def make_use_request(request_id, table_name=CUSTOMERS, **fields):
    request = {"request_id": request_id, "requested_at": NOON, "kind": "authorization"}
    return {**request, "table_name": table_name, **fields}


def make_query_request(request_id, sql_text, **fields):
    return make_use_request(
        request_id, None, **{"kind": "query", "sql_text": sql_text, **fields}
    )


def make_export_fields(system, jurisdiction="US", consumer="EU"):
    return {
        "operation": "export",
        "intended_use": "external_sharing",
        "destination": {"system": system, "jurisdiction": jurisdiction},
        "consumer_jurisdiction": consumer,
    }


def make_review(
    review_id, request_id, decision, controls_attested=None, reviewed_at=NOON
):
    key_fields = {
        "review_id": review_id,
        "request_id": request_id,
        "reviewed_at": reviewed_at,
    }
    return {**key_fields, "decision": decision, "controls_attested": controls_attested}


def make_change_file(file_id, content, **fields):
    text = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    return {"file_id": file_id, "submitted_at": NOON, "content": text, **fields}


def make_response(log_id, body, tool_name="authorize_use", logged_at=NOON):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "log_id": log_id,
        "logged_at": logged_at,
        "tool_name": tool_name,
        "body": text,
    }


OFFICER_EXEMPTION = {"exempt_roles": ["PRIVACY_OFFICER"]}
BOTH_CONTROLS = {"requires_approval": True, "requires_anonymization": True}

TABLES = {
    "governed_tables": [
        table(CUSTOMERS, has_pii=True, sensitivity="confidential", owner="Member Desk"),
        table(TICKETS, has_pii=True, sensitivity="high"),
        table(EVENTS, has_pii=False, sensitivity="internal"),
        table(EXPORTS, has_pii=True, sensitivity="restricted"),
    ],
    "column_details": [
        *(
            make_column(CUSTOMERS, name)
            for name in ("CUSTOMER_ID", "REGION", "ACCOUNT_STATUS", "ARR")
        ),
        make_column(CUSTOMERS, "CUSTOMER_NAME", "redact", **OFFICER_EXEMPTION),
        make_column(
            CUSTOMERS,
            "EMAIL",
            "partial_mask",
            masking_config='{"visible_domain": true}',
            **OFFICER_EXEMPTION,
        ),
        *(make_column(TICKETS, name) for name in ("TICKET_ID", "CUSTOMER_ID")),
        make_column(TICKETS, "TICKET_TEXT", "redact", exempt_roles=["CARE_LEAD"]),
        make_column(EVENTS, "DEVICE_ID", "hash", **OFFICER_EXEMPTION),
    ],
    "deployed_rules": [
        make_rule(
            "how-to-export", CUSTOMERS, "instruction", {}, title="Export with care"
        ),
        make_rule(
            "may-analyze",
            CUSTOMERS,
            "permitted_use",
            {"uses": ["analytics", "reporting"]},
        ),
        make_rule(
            "no-marketing",
            CUSTOMERS,
            "prohibited_use",
            {"uses": ["marketing", "resale"]},
        ),
        make_rule(
            "watch-reports",
            CUSTOMERS,
            "prohibited_use",
            {"uses": ["reporting"]},
            "monitor",
        ),
        make_rule("no-training", TICKETS, "ai_governance", {"allowTraining": False}),
        make_rule(
            "events-ok", EVENTS, "permitted_use", {"uses": ["analytics"]}, "advisory"
        ),
        make_transfer_rule(
            "crm",
            CUSTOMERS,
            "conditional",
            ["PARTNER_CRM"],
            instruction_id="how-to-export",
            **BOTH_CONTROLS,
        ),
        make_transfer_rule("no-ads", CUSTOMERS, "deny", ["ADS_PLATFORM"]),
        make_transfer_rule(
            "staged-crm", EXPORTS, "conditional", ["PARTNER_CRM"], **BOTH_CONTROLS
        ),
        make_transfer_rule(
            "staged-billing", EXPORTS, "conditional", ["BILLING_BUREAU"]
        ),
        make_transfer_rule("staged-ads", EXPORTS, "deny", ["ADS_PLATFORM"]),
    ],
}
