WITH ranks(label, level) AS (
    VALUES ('internal', 1), ('medium', 1), ('confidential', 2), ('high', 2), ('restricted', 3), ('critical', 3)
), tables AS (
    SELECT *, coalesce(level, 0) AS rank FROM governed_tables LEFT JOIN ranks ON label = lower(sensitivity)
), searches AS (
    SELECT DISTINCT request_id, filters AS f, coalesce(level, 0) AS min_rank
    FROM access_requests LEFT JOIN ranks ON label = lower(filters.min_sensitivity)
    WHERE kind = 'discover'
)
SELECT request_id, (
    SELECT count(*) FROM tables t
    WHERE coalesce(upper(trim(f.database_name, E' \t\r\n')), '') IN ('', t.database_name)
      AND coalesce(upper(trim(f.schema_name, E' \t\r\n')), '') IN ('', t.schema_name)
      AND coalesce(f.domain, '') IN ('', t.domain)
      AND (f.has_pii IS NULL OR f.has_pii = coalesce(t.has_pii, false))
      AND (coalesce(len(f.compliance_any), 0) = 0 OR list_has_any(f.compliance_any, t.compliance_frameworks))
      AND t.rank >= min_rank
) AS total
FROM searches
