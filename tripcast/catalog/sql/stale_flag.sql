-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
SELECT trim(tag_id) AS tag_id, computed_on, min_days, CASE WHEN min_days > 15 THEN 1 ELSE 0 END AS stale
FROM tag_history_stats
