"""Edge-case test tables: nulls, duplicates, whitespace padding, wrong types and malformed text.

All data is synthetic, and the invalid JSON, YAML and SQL are intentional.
"""

import itertools
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests import example
from tests.example import (
    CUSTOMERS,
    EVENTS,
    EXPORTS,
    TICKETS,
    make_change_file,
    make_column,
    make_response,
    make_rule,
    table,
    make_transfer_rule,
)

ORDERS = "SHOP.MART.ORDERS"
STRAY = "NOT.GOVERNED.STRAY"

ABSENT = object()


def random_combinations(count, **choices):
    """Generate rows from random combinations of the choices, seeded for reproducibility."""
    rng = random.Random(",".join(choices))
    rows = (
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    )
    return [
        {name: value for name, value in row.items() if value is not ABSENT}
        for row in rows
    ]


def with_ids(id_column, rows, format_id=int):
    return [{id_column: format_id(index), **row} for index, row in enumerate(rows)]


def with_duplicates(rows):
    return rows + rows[::7]


# The second timestamp falls in a daylight saving gap, so it doesn't exist in the test time zone.
TIMESTAMPS = [
    datetime(2026, 3, 8, 1, 59, 59, 999999),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 15, 2, 30),
    datetime(2026, 3, 15, 2, 30, 0, 1),
    datetime(2026, 6, 1),
]
HISTORICAL_TIMESTAMPS = [
    None,
    datetime(2024, 2, 29, 23),
    datetime(2025, 3, 31),
    datetime(2025, 4, 1),
    *TIMESTAMPS,
]
TEXTS = [
    None,
    "",
    "a",
    "@",
    "@x",
    "a@",
    "ab@c@d.example",
    " Zoë 🙂 ",
    'say "NA",\\\r\nnull',
]
REGIONS = [None, "", "EU", "eu", "CA", "NA"]
SYSTEMS = [
    None,
    "",
    "PARTNER_CRM",
    "partner_crm",
    " PARTNER_CRM",
    "ADS_PLATFORM",
    "BILLING_BUREAU",
]
JURISDICTIONS = [None, "", "US", "US", "us", "EU"]
USES = [
    None,
    "",
    "analytics",
    "Analytics",
    " analytics",
    "MARKETING",
    "resale",
    "reporting",
    "train",
]
OPERATIONS = [None, "", "read", "export", "EXPORT", "Train", "export "]
ROLES = [None, "", "DATA_ANALYST", "\tprivacy_officer\n"]
TABLE_NAMES = [
    None,
    "",
    CUSTOMERS,
    CUSTOMERS,
    " hub.main.customers\r",
    TICKETS,
    ORDERS,
    STRAY,
]
COLUMN_LISTS = [
    None,
    [],
    [None],
    [""],
    [" email ", "EMAIL", "nope"],
    ["arr", None, "region"],
]
ATTESTATIONS = [None, [], [None], ["b", "a", "b", None], ["a"], [""]]
STATEMENTS = [
    None,
    "",
    f"select email from {CUSTOMERS.lower()} join {TICKETS} on ticket_text = {CUSTOMERS}",
    f"SELECT arr /* , email */ FROM {CUSTOMERS} -- {TICKETS}\n WHERE email = 'it''s {ORDERS}'",
    f"SELECT 'never closed FROM {CUSTOMERS}",
    f"SELECT arr FROM {CUSTOMERS} /* never closed {TICKETS}",
    f"SELECT count(*), arr * 2 FROM {CUSTOMERS}",
    f'SELECT\n\tc.\n* FROM "HUB"."MAIN"."CUSTOMERS" c, {STRAY}, {ORDERS}',
    f"SELECT DISTINCT/**/* FROM {ORDERS}",
    f"SELECT emaıl, x.select FROM {CUSTOMERS} WHERE ßemail",
    f"SELECT (SELECT ticket_text FROM {TICKETS}), email FROM {CUSTOMERS}",
    f"SELECT {CUSTOMERS}.email FROM X.{CUSTOMERS}, {CUSTOMERS}_OLD, MAIN.CUSTOMERS",
    f"SELECT 'a\\', email, '--' FROM {CUSTOMERS}",
]
LABELS = [
    ABSENT,
    None,
    "",
    7,
    "ALLOW",
    "approved",
    "Warn",
    "CONDITIONAL",
    "DENY",
    "block",
    " DENY",
]
TEXT_VALUES = [ABSENT, ABSENT, None, "", 0, ["x"], "some words", "explain_why"]
EVIDENCE_IDS = [ABSENT, None, "", 5, "ev-1", "ev-2", "ev-3"]
FLAGS = [ABSENT, None, True, False, "true", 1]
CONTROLS = [
    ABSENT,
    None,
    "",
    " lone ",
    3,
    {},
    [" a ", "a", "", None, 1, {"z": 1, "b": "x, y"}, "b"],
]

CHANGES = random_combinations(
    120,
    change_id=[ABSENT, "", 3, "c1"],
    kind=[
        ABSENT,
        " ",
        "sql_model",
        " ad_hoc_sql\n",
        "Sql_Model",
        "export_job",
        "data_job",
        1,
    ],
    description=[ABSENT, "why"],
    sql=[ABSENT, 4, *STATEMENTS],
    table_name=[["x"], *TABLE_NAMES],
    columns=["email", [1], *COLUMN_LISTS],
    operation=OPERATIONS,
    intended_use=USES,
    actor_role=ROLES,
    destination=[
        "US",
        *random_combinations(6, system=SYSTEMS, jurisdiction=JURISDICTIONS),
    ],
    destination_system=[ABSENT, *SYSTEMS],
    consumer_jurisdiction=JURISDICTIONS,
)

REPLY_DATA = random_combinations(
    400,
    decision=LABELS
    + random_combinations(
        12,
        decision=LABELS,
        overall_decision=LABELS,
        rationale=TEXT_VALUES,
        reason_codes=[ABSENT, ["B"]],
    ),
    overall_decision=LABELS,
    rationale=TEXT_VALUES,
    summary=TEXT_VALUES,
    reason_codes=[ABSENT, "A", ["A", 1, None, "", "A"]],
    decision_id=EVIDENCE_IDS,
    validation_id=EVIDENCE_IDS,
    conditions=CONTROLS,
    obligations=CONTROLS,
    required_controls=CONTROLS,
    agent_action=[ABSENT, "stop"]
    + random_combinations(
        20,
        type=TEXT_VALUES,
        message=TEXT_VALUES,
        safe_next_step=TEXT_VALUES,
        suggested_next_tool=TEXT_VALUES,
        validation_id=EVIDENCE_IDS,
        rewrite_required=FLAGS,
        can_execute_query=FLAGS,
    ),
    table_name=[9, *TABLE_NAMES],
    tables_accessed=[ABSENT, [], [""], [1, TICKETS], [TICKETS]],
    operation=OPERATIONS,
    intended_use=USES,
    columns=[
        *COLUMN_LISTS,
        [
            "x",
            *random_combinations(
                6,
                column_name=TEXT_VALUES,
                masking_type=TEXT_VALUES,
                masking=[None, {"type": "hash"}],
            ),
        ],
    ],
    sql_findings=[ABSENT, {}]
    + [
        [1, finding]
        for finding in random_combinations(
            12,
            code=[ABSENT, "PII_EXPOSED", "MASKING_REQUIRED", "PII_COLUMN_SELECTED"],
            type=[ABSENT, ABSENT, "PII_COLUMN"],
            column=TEXT_VALUES,
        )
    ],
)
ENVELOPES = random_combinations(
    len(REPLY_DATA),
    request_id=EVIDENCE_IDS,
    status=TEXT_VALUES,
    snapshot_id=["", 1, "snap-a", "snap-b", "snap-c"],
    as_of=[
        "2026-03-08T02:30:00Z",
        "2026-05-01T00:00:00Z",
        "2026-02-30T00:00:00Z",
        "2026-03-10",
        1,
    ],
)
BODIES = [
    *({**envelope, "data": data} for envelope, data in zip(ENVELOPES, REPLY_DATA)),
    *(
        None,
        "",
        "[]",
        "null",
        '"text"',
        "{}",
        '{"data": null}',
        '{"status": "ok"',
        '{"a": 1} tail',
    ),
    '{"a": 1},{"b": 2}',
]
TOOLS = itertools.cycle(
    ("authorize_use", "validate_query_context", "inspect_data_meaning")
)

POLICY_HEADER = "apiVersion: policy.example/v1\nkind: DataPolicy\n"
POLICIES = [
    None,
    "spec:\n  selector: {}",
    POLICY_HEADER + "spec:\n  selector: [unclosed",
    POLICY_HEADER + "spec:\n  selector: {tables: []}\n---\nsecond: document",
    POLICY_HEADER
    + "metadata: {name: dated, version: 2026-02-30}\nspec:\n  selector: {tables: []}",
    POLICY_HEADER + "metadata: {name: 12}\nspec:\n  selector: {tables: []}",
    POLICY_HEADER + "metadata: {name: care}\nspec:\n  selector: {tables: everything}",
    POLICY_HEADER
    + f"metadata: {{name: care, version: '1'}}\nspec:\n  selector: {{tables: [{TICKETS}]}}",
    POLICY_HEADER
    + f"metadata: {{name: bare, version: 1.5}}\r\nspec:\r\n  selector: {{tables: [{ORDERS}]}}",
    POLICY_HEADER
    + f"""metadata: {{name: care, version: "2", labels: {{1: x, team: care}}}}
spec:
  enforcementMode: enforce  # a comment
  priority: true
  selector: {{tables: [" hub.main.customers ", {CUSTOMERS}, "", 7, null, {STRAY}]}}
  accessControl: {{masking: {{config: {{showFirst: 2, showLast: "1"}}, exemptRoles: [B, A, B, 1]}}}}
  meaningLayer:
    permittedUses: &uses [Marketing, marketing, 3, resale]
    prohibitedUses: [analytics, resale]
    aiGovernance: {{allowTraining: "no"}}
    lineage: {{sources: *uses}}
  transferGovernance:
    rules:
      - not a rule
      - {{id: half, operations: [export], destinationSystems: []}}
      - operations: [export, EXPORT]
        destinationSystems: [partner_crm, 5]
        destinationJurisdictions: [US]
        consumerJurisdictions: [EU, BR]
        requiresApproval: "true"
        requiresAnonymization: true
""",
]

TABLES = {
    "governed_tables": [
        table(
            CUSTOMERS,
            sensitivity="HIGH",
            has_pii=True,
            domain="Members",
            compliance_frameworks=[
                "transfer_limited",
                None,
                "no_model_training",
                "transfer_limited",
            ],
            definitions=[
                None,
                {"term": " Seat "},
                {"term": "seat", "definition": "x"},
                {"term": ""},
            ],
            lineage_sources=[" support_tickets", "", None, "FEED.IN", "CUSTOMERS"],
            lineage_dependents=["SUPPORT_TICKETS", "FEED.OUT"],
            lineage_transformations=["b", None, "a", "b"],
            retention_period=" 1 YEAR\n",
            retention_action="archive",
        ),
        table(TICKETS, lineage_sources=["CUSTOMERS"], retention_period="1000 days"),
        table(EVENTS, retention_period="15 months", retention_action="delete"),
        table(
            EXPORTS,
            pii_column_count=0,
            retention_period="30 days",
            retention_action="Delete",
        ),
        table(
            ORDERS,
            has_pii=False,
            sensitivity=" high",
            domain="",
            compliance_frameworks=["legal_hold"],
            definitions=[{"term": "SEAT", "definition": "y"}] * 2,
            lineage_sources=["feed.out"],
        ),
    ],
    "column_details": [
        *example.TABLES["column_details"],
        make_column(
            CUSTOMERS,
            "COUNTRY",
            "partial_mask",
            masking_config='{"visible_domain": "true"}',
        ),
        make_column(CUSTOMERS, "ACCOUNT_ID", "scramble", exempt_roles=[None, ""]),
        make_column(CUSTOMERS, "SIGNUP_DATE", "hash"),
        make_column(EVENTS, "REGION", "redact"),
        make_column(ORDERS, "EMAIL", "", is_pii=None),
        make_column(STRAY, "EMAIL", "hash"),
    ],
    "deployed_rules": [
        *example.TABLES["deployed_rules"],
        make_rule(
            "r1",
            ORDERS,
            "permitted_use",
            {"uses": ["ANALYTICS", "analytics", 1, None]},
            None,
        ),
        make_rule("r2", ORDERS, "prohibited_use", {"uses": "analytics", "effect": 1}),
        make_rule(
            "r3", ORDERS, "prohibited_use", '{"uses": ["analytics"', instruction_id="r1"
        ),
        make_rule(
            "r4",
            ORDERS,
            "ai_governance",
            {"allowTraining": "false", "uses": ["resale"]},
        ),
        make_rule(
            "r5", CUSTOMERS, "ai_governance", {"allowTraining": False}, "Enforce", None
        ),
        make_rule(
            "r6",
            STRAY,
            "prohibited_use",
            {"uses": ["marketing"]},
            instruction_id="how-to-export",
        ),
        make_rule("r7", ORDERS, "novel_type", {}),
        make_rule("r8", ORDERS, "instruction", "[]"),
        make_rule("r9", CUSTOMERS, "row_access", {"filter": "REGION"}),
        make_rule("r10", CUSTOMERS, "row_access", {"filter": "REGION"}, "monitor"),
        make_rule("r11", EVENTS, "row_access", {"filter": "REGION"}, None),
        make_rule("r12", TICKETS, "row_access", {"filter": "region"}),
        make_rule(
            "r13",
            CUSTOMERS,
            "column_masking",
            {"columns": [" arr", "ARR", "EMAIL", "GONE", 1]},
        ),
        make_rule("r14", ORDERS, "export_review", {"requires_approval": True}),
        make_transfer_rule(
            "t1",
            CUSTOMERS,
            "conditional",
            ["partner_crm", "PARTNER_CRM", None],
            weight=None,
        ),
        make_transfer_rule(
            "t2", CUSTOMERS, "conditional", ["ADS_PLATFORM", "", "BILLING_BUREAU"]
        ),
        make_transfer_rule(
            "t3", CUSTOMERS, "deny", ["BILLING_BUREAU"], mode="advisory"
        ),
        make_transfer_rule("t4", ORDERS, None, ["PARTNER_CRM"]),
        make_transfer_rule("t5", TICKETS, "deny", None, operations=["share"]),
    ],
    "access_requests": with_duplicates(
        with_ids(
            "request_id",
            random_combinations(
                2500,
                requested_at=TIMESTAMPS,
                kind=[None, "Query", "question", "inspect", "explain", "discover"]
                + ["query"] * 3
                + ["authorization"] * 8,
                table_name=TABLE_NAMES,
                column_names=COLUMN_LISTS,
                sql_text=STATEMENTS,
                operation=OPERATIONS,
                intended_use=USES,
                actor_role=ROLES,
                destination=[
                    None,
                    *random_combinations(
                        30, system=SYSTEMS, jurisdiction=JURISDICTIONS
                    ),
                ],
                consumer_jurisdiction=JURISDICTIONS,
                title=TEXTS,
                description=TEXTS,
                owner=[None, "", "Desk"],
                reviewer_queue=[None, "", "privacy"],
                required_attestations=ATTESTATIONS,
                tool_name=[None, "", "fetch"],
                asset=[None, "", "wiki", "mail", "chat"],
                expected_decision=[None, "DENY", "ALLOW", "deny"],
                question=[
                    None,
                    "",
                    "an EMAIL campaign?",
                    "Identify them",
                    "care care  resale\tspec:",
                ],
                evidence_id=[None, "", "ev-1", "ev-2", "ev-9"],
                filters=[None]
                + random_combinations(
                    150,
                    database_name=[None, None, " ", " hub", "SHOP"],
                    schema_name=[None, None, "", "main"],
                    domain=[None, None, "", "Members"],
                    has_pii=[None, None, True, False],
                    compliance_any=[
                        None,
                        [],
                        [None],
                        ["transfer_limited", "no_model_training"],
                    ],
                    min_sensitivity=[None, "Confidential", "odd"],
                ),
            ),
            "rq-{}".format,
        )
    ),
    "reviews": with_duplicates(
        with_ids(
            "review_id",
            random_combinations(
                4000,
                request_id=[f"rq-{index}" for index in range(2600)],
                reviewed_at=TIMESTAMPS,
                decision=[None, "", "approve", " APPROVE\n", "Reject", "later"],
                controls_attested=ATTESTATIONS,
            ),
            "rv-{}".format,
        )
    ),
    "change_set_files": [
        make_change_file(
            index, content, submitted_at=TIMESTAMPS[0] + timedelta(days=index // 2 * 3)
        )
        for index, content in enumerate(
            [
                *(None, "", "[", '"text"', "[] tail", [], {}, {"changes": {}}),
                {"change_set_id": "nothing", "changes": []},
                {"change_set_id": 5, "changes": [None, 1, "x", [], {}]},
                {"change_set_id": "big", "changes": CHANGES},
                *([change] for change in CHANGES[:30]),
            ]
        )
    ],
    "recorded_responses": [
        make_response(index, body, tool, TIMESTAMPS[index % len(TIMESTAMPS)])
        for index, (body, tool) in enumerate(zip(BODIES, TOOLS))
    ],
    "policy_files": [
        {
            "file_id": index,
            "file_path": f"p/{index % 6}",
            "committed_at": committed_at,
            "content": content,
        }
        for index, (committed_at, content) in enumerate(
            [
                *((TIMESTAMPS[2], text) for text in POLICIES),
                (TIMESTAMPS[1], POLICIES[7]),
                (TIMESTAMPS[4], None),
            ]
        )
    ],
    "customers": with_duplicates(
        random_combinations(
            80,
            customer_id=range(20),
            account_id=TEXTS,
            customer_name=TEXTS,
            email=TEXTS,
            region=REGIONS,
            country=TEXTS,
            account_status=[None, "active", "active", "Active", "active "],
            signup_date=[None, date(2020, 1, 1)],
            closed_date=[None, date(2024, 2, 29), date(2025, 7, 1), date(2025, 7, 2)],
            arr=[None, Decimal("-1.50"), Decimal("9999999999.99")],
        )
    ),
    "product_usage_events": with_duplicates(
        random_combinations(
            80,
            event_id=range(20),
            event_ts=HISTORICAL_TIMESTAMPS,
            device_id=TEXTS,
            region=REGIONS,
        )
    ),
    "support_tickets": with_duplicates(
        random_combinations(
            40,
            ticket_id=["", "#1"],
            closed_at=HISTORICAL_TIMESTAMPS,
            ticket_text=TEXTS,
            region=REGIONS,
        )
    ),
    "customer_exports": with_duplicates(
        random_combinations(
            600,
            export_id=["x1", "x2", "x3"],
            customer_id=[None, 1, 2],
            customer_name=TEXTS,
            email=TEXTS,
            export_batch_id=[None, *(f"rq-{index}" for index in range(12))],
            batch_created_at=HISTORICAL_TIMESTAMPS,
            destination_system=SYSTEMS,
            destination_jurisdiction=JURISDICTIONS,
            consumer_jurisdiction=JURISDICTIONS,
        )
    ),
    "documents": with_ids(
        "doc_id",
        random_combinations(
            20,
            text=[None, "", "aaaaaaaaa", "ÉCOLE école ecole", "a.*b (a.*b) 🙂🙂🙂🙂"],
            source=[None, "", "wiki", "mail", "chat", "unknown"],
        ),
    ),
    "benchmark": with_ids(
        "item_id",
        [
            {"text": text}
            for text in (None, "a bc", "aaaa AAAA", "École\na.*b", "🙂🙂🙂🙂")
        ],
    ),
}
