-- The statements of "asked" without strings, comments and double quotes.
SELECT request_id,
       replace(regexp_replace(sql_text, '''[^'']*(''|$)|--[^\n]*|/\*.*?(\*/|$)', ' ', 'gs'), '"', '') AS code
FROM asked
WHERE sql_text IS NOT NULL
