-- with reply_fields
SELECT log_id, len(found) AS findings,
       len([f FOR f IN found
              IF str[f || '.code'] = 'PII_COLUMN_SELECTED' OR str[f || '.type'] = 'PII_COLUMN'
              OR str[f || '.code'] = 'MASKING_REQUIRED' AND txt[f || '.column'] IS NOT NULL]) > 0 AS needs_revision,
       needs_revision OR len([f FOR f IN found IF str[f || '.code'] = 'PII_EXPOSED']) > 0 AS needs_revision_wide
FROM (
    SELECT *, [p FOR p IN map_keys(typ)
                 IF regexp_full_match(p, '\$\.data\.sql_findings\[\d+\]') AND typ[p] = 'OBJECT'] AS found
    FROM reply_fields WHERE tool_name = 'validate_query_context'
)
