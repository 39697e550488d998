-- with authorizations
SELECT request_id, tbl AS table_name, decision, reason_codes, new_evidence_id AS evidence_id
FROM authorizations
