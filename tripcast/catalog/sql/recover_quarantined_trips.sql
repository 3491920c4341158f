-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH latest AS (
    SELECT *, nullif(upper(replace(vehicle_number, ' ', '')), '') AS plate, nullif(trim(tag_id), '') AS tag
    FROM toll_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY posted_ts DESC) = 1
),
rejected AS (
    SELECT * FROM latest
    WHERE tag IS NULL OR NOT coalesce(regexp_full_match(exit_plaza_id, '[0-9]{6}'), false) OR coalesce(entry_ts > exit_ts, false)
),
mended AS (
    SELECT r.* REPLACE (
               coalesce(r.tag, (SELECT any_value(l.tag) FROM latest l WHERE l.plate = r.plate HAVING count(DISTINCT l.tag) = 1)) AS tag_id,
               CASE WHEN entry_ts > exit_ts THEN NULL ELSE entry_ts END AS entry_ts,
               CASE WHEN regexp_full_match(exit_plaza_id, '[0-9]{1,5}') THEN lpad(exit_plaza_id, 6, '0') ELSE exit_plaza_id END AS exit_plaza_id),
           list_filter([
               CASE WHEN entry_ts > exit_ts THEN 'entry_time' END,
               CASE WHEN regexp_full_match(exit_plaza_id, '[0-9]{1,5}') THEN 'exit_plaza' END,
               CASE WHEN r.tag IS NULL THEN 'tag' END], lambda x: x IS NOT NULL) AS repairs
    FROM rejected r
)
SELECT txn_id, toll_txn_id, response_code, txn_status_id, trip_stage_id, tag_id, reason_code, reason_desc, vehicle_class, entry_ts, exit_ts, vehicle_number, entry_plaza_id, exit_plaza_id, posted_ts, discount_amount, CAST(exit_ts AS DATE) AS trip_date, repairs
FROM mended
WHERE tag_id IS NOT NULL AND regexp_full_match(exit_plaza_id, '[0-9]{6}')
