-- The deployed rules with their JSON settings read and their lists in lower case.
SELECT *,
       coalesce(enforcement_mode = 'enforce', false) AS enforced,
       CASE WHEN json_type(doc, '$.uses') = 'ARRAY'
            THEN [lower(u ->> '$') FOR u IN json_extract(doc, '$.uses[*]') IF json_type(u) = 'VARCHAR']
            ELSE [] END AS uses,
       coalesce((doc -> '$.allowTraining')::VARCHAR = 'false', false) AS bans_training,
       list_contains([lower(x) FOR x IN operations], 'export') AS covers_export,
       [lower(x) FOR x IN destination_systems] AS to_systems,
       [lower(x) FOR x IN destination_jurisdictions] AS to_places,
       [lower(x) FOR x IN consumer_jurisdictions] AS from_places
FROM (SELECT *, try_cast(rule_data AS JSON) AS doc FROM deployed_rules)
