"""Schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

# The database and schema under which the catalogue lists the governed data tables.
GOVERNED_SCHEMA = "HUB.MAIN"

GOVERNED_TABLES = (
    "customers",
    "product_usage_events",
    "support_tickets",
    "customer_exports",
)

SCHEMAS = {
    "customers": """
        customer_id bigint, account_id string, customer_name string, email string, region string,
        country string, account_status string, marketing_consent string, signup_date date,
        closed_date date, arr decimal(12,2)""",
    "product_usage_events": """
        event_id bigint, customer_id bigint, event_type string, event_ts timestamp_ntz,
        feature_name string, device_id string, region string""",
    "support_tickets": """
        ticket_id string, customer_id bigint, priority string, created_at timestamp_ntz,
        closed_at timestamp_ntz, region string, ticket_text string""",
    "customer_exports": """
        export_id string, customer_id bigint, customer_name string, email string,
        account_status string, export_batch_id string, batch_created_at timestamp_ntz,
        destination_system string, destination_jurisdiction string,
        consumer_jurisdiction string""",
    "governed_tables": """
        full_table_name string, database_name string, schema_name string, table_name string,
        sensitivity string, enforcement_mode string, compliance_frameworks array<string>,
        has_pii boolean, pii_column_count int, classified_column_count int, domain string,
        owner string, steward string, purpose string,
        definitions array<struct<term: string, definition: string>>,
        lineage_sources array<string>, lineage_transformations array<string>,
        lineage_dependents array<string>, retention_period string, retention_trigger string,
        retention_action string""",
    "column_details": """
        full_table_name string, column_name string, data_type_id string, data_category string,
        classification_confidence decimal(4,2), effective_sensitivity string, is_pii boolean,
        masking_type string, masking_config string, exempt_roles array<string>""",
    "deployed_rules": """
        rule_id string, full_table_name string, rule_type string, policy_id string,
        enforcement_mode string, priority string, weight decimal(4,2), instruction_id string,
        rule_data string, effect string, operations array<string>,
        destination_systems array<string>, destination_jurisdictions array<string>,
        consumer_jurisdictions array<string>, requires_approval boolean,
        requires_anonymization boolean, title string, description string""",
    "policy_files": """
        file_id bigint, file_path string, committed_at timestamp_ntz, content string""",
    "access_requests": """
        request_id string, requested_at timestamp_ntz, kind string, table_name string,
        column_names array<string>, sql_text string, operation string, intended_use string,
        actor_role string, destination struct<system: string, jurisdiction: string>,
        consumer_jurisdiction string, title string, description string, owner string,
        reviewer_queue string, required_attestations array<string>, tool_name string,
        asset string, expected_decision string, question string, evidence_id string,
        filters struct<
            database_name: string, schema_name: string, domain: string, has_pii: boolean,
            compliance_any: array<string>, min_sensitivity: string>""",
    "reviews": """
        review_id string, request_id string, reviewed_at timestamp_ntz, reviewer string,
        decision string, comments string, controls_attested array<string>""",
    "change_set_files": """
        file_id bigint, repository string, submitted_at timestamp_ntz, content string""",
    "recorded_responses": """
        log_id bigint, logged_at timestamp_ntz, tool_name string, body string""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
}


def get_qualified_table_name(table: str) -> str:
    """Return the fully qualified catalogue name of a governed data table."""
    return f"{GOVERNED_SCHEMA}.{table.upper()}"
