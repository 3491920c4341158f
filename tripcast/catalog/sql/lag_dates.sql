-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH anchors AS (SELECT DISTINCT CAST(exit_ts AS DATE) AS anchor_date FROM toll_txns WHERE exit_ts IS NOT NULL)
SELECT anchor_date, CAST(k AS INTEGER) AS k, anchor_date - CAST(k AS INTEGER) AS lag_date,
       strftime(anchor_date - CAST(k AS INTEGER), '%m/%d/%Y') AS us_text,
       strftime(anchor_date - CAST(k AS INTEGER), '%Y-%m-%d') AS iso_text
FROM anchors, range(1, 8) AS r(k)
