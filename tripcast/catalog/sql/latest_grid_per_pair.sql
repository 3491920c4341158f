-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
SELECT trim(tag_id) AS tag_id, plaza_id, as_of, travelled_1, travelled_2, travelled_3, travelled_4, travelled_5, travelled_6, travelled_7, daily_pass
FROM week_flags
QUALIFY row_number() OVER (
    PARTITION BY trim(tag_id), plaza_id
    ORDER BY as_of DESC, travelled_1 DESC NULLS LAST, travelled_2 DESC NULLS LAST, travelled_3 DESC NULLS LAST, travelled_4 DESC NULLS LAST, travelled_5 DESC NULLS LAST, travelled_6 DESC NULLS LAST, travelled_7 DESC NULLS LAST, daily_pass DESC NULLS LAST) = 1
