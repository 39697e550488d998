-- The tokens of "cleaned_statements", each with the nearest SELECT or FROM before it.
SELECT *,
       last_value(CASE WHEN token IN ('SELECT', 'FROM') THEN token END IGNORE NULLS) OVER (
           PARTITION BY request_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS clause
FROM (
    SELECT request_id, upper(unnest(found)) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT request_id, regexp_extract_all(code, '[A-Za-z0-9_.]+') AS found FROM cleaned_statements)
)
