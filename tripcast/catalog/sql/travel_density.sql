-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
SELECT trim(tag_id) AS tag_id, computed_on,
       100.0 * CAST(unique_days AS DOUBLE) / nullif(CAST(max_days AS DOUBLE), 0) AS density,
       CAST(CASE WHEN unique_days = 0 THEN 0 WHEN max_days <> 0 THEN 100 * (unique_days // max_days) END AS BIGINT) AS density_int
FROM tag_history_stats
