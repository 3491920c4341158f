-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH g AS (SELECT * REPLACE (trim(tag_id) AS tag_id) FROM week_flags),
h AS (SELECT * REPLACE (trim(tag_id) AS tag_id) FROM tag_history_stats),
d AS (SELECT * REPLACE (trim(tag_id) AS tag_id) FROM plaza_discount_flags)
SELECT DISTINCT g.tag_id, g.plaza_id
FROM g
WHERE g.plaza_id IN (SELECT plaza_id FROM toll_plazas)
  AND EXISTS (SELECT 1 FROM h WHERE h.tag_id = g.tag_id)
  AND EXISTS (SELECT 1 FROM d WHERE d.tag_id = g.tag_id AND d.plaza_id = g.plaza_id)
