-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH g AS (SELECT * REPLACE (trim(tag_id) AS tag_id) FROM week_flags),
h AS (SELECT * REPLACE (trim(tag_id) AS tag_id) FROM tag_history_stats),
d AS (SELECT * REPLACE (trim(tag_id) AS tag_id) FROM plaza_discount_flags),
joined AS (
    SELECT g.tag_id, g.plaza_id, g.as_of, g.travelled_1, g.travelled_2, g.travelled_3, g.travelled_4, g.travelled_5, g.travelled_6, g.travelled_7,
           g.daily_pass, h.unique_days, h.min_days, h.max_days, d.discount_applied
    FROM g JOIN h ON h.tag_id = g.tag_id JOIN d ON d.tag_id = g.tag_id AND d.plaza_id = g.plaza_id
)
SELECT * FROM joined
