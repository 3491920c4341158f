-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH latest AS (
    SELECT * FROM toll_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY posted_ts DESC) = 1
),
checked AS (
    SELECT *,
           list_filter([
               CASE WHEN NOT coalesce(regexp_full_match(exit_plaza_id, '[0-9]{6}'), false) THEN 'bad_exit_plaza' END,
               CASE WHEN coalesce(trim(tag_id), '') = '' THEN 'blank_tag' END,
               CASE WHEN entry_ts > exit_ts THEN 'entry_after_exit' END], lambda x: x IS NOT NULL) AS reasons
    FROM latest
)
SELECT txn_id, toll_txn_id, response_code, txn_status_id, trip_stage_id, trim(tag_id) AS tag_id, reason_code, reason_desc, vehicle_class, entry_ts, exit_ts, vehicle_number, entry_plaza_id, exit_plaza_id, posted_ts, discount_amount, CAST(exit_ts AS DATE) AS trip_date FROM checked WHERE len(reasons) = 0
