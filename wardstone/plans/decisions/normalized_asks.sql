-- The rows of "asks" in the form in which they are compared with rules.
SELECT *,
       upper(trim(table_name, E' \t\r\n')) AS tbl,
       upper(trim(actor_role, E' \t\r\n')) AS role,
       list_transform(coalesce(column_names, []), lambda c: upper(trim(c, E' \t\r\n'))) AS cols,
       lower(coalesce(nullif(operation, ''), 'read')) AS op,
       lower(coalesce(nullif(intended_use, ''), 'analytics')) AS purpose_asked,
       op = 'train' OR purpose_asked IN ('ml_training', 'training', 'train') AS training,
       lower(nullif(destination.system, '')) AS to_system,
       lower(nullif(destination.jurisdiction, '')) AS to_place,
       lower(nullif(consumer_jurisdiction, '')) AS from_place
FROM asks
