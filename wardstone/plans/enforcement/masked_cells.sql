-- The rows of "viewed" with their text columns, given as the map "cells", masked for actor_role.
WITH masks AS (
    SELECT full_table_name, map(list(lower(column_name)), list({
               'type': masking_type, 'exempt': exempt_roles,
               'domain': (try_cast(masking_config AS JSON) -> '$.visible_domain')::VARCHAR = 'true'})) AS mask
    FROM column_details WHERE masking_type IS NOT NULL GROUP BY full_table_name
)
SELECT viewed.*, map(map_keys(cells), [CASE
           WHEN cells[c] IS NULL OR mask[c] IS NULL OR list_contains(mask[c].exempt, actor_role) THEN cells[c]
           WHEN mask[c].type = 'hash' THEN sha256(cells[c])
           WHEN mask[c].type = 'partial_mask' THEN coalesce(array_to_string([
               CASE WHEN i = 1 OR mask[c].domain AND contains(cells[c], '@') AND NOT contains(cells[c][i + 1:], '@')
                    THEN cells[c][i] ELSE '*' END
               FOR i IN generate_series(1, length(cells[c]))], ''), '')
           ELSE '[REDACTED]' END FOR c IN map_keys(cells)]) AS seen
FROM viewed LEFT JOIN masks USING (full_table_name)
