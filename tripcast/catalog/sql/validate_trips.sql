-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH listed AS (SELECT DISTINCT plaza_id FROM toll_plazas),
flags AS (
    SELECT
      count(*) FILTER (WHERE coalesce(trim(tag_id), '') = '') AS blank_tag,
      count(*) FILTER (WHERE tag_id IS NOT NULL AND trim(tag_id) <> tag_id) AS padded_tag,
      count(*) FILTER (WHERE NOT coalesce(regexp_full_match(exit_plaza_id, '[0-9]{6}'), false)) AS bad_exit_plaza,
      count(*) FILTER (WHERE coalesce(regexp_full_match(exit_plaza_id, '[0-9]{6}'), false)
                         AND exit_plaza_id NOT IN (SELECT plaza_id FROM listed)) AS unlisted_exit_plaza,
      count(*) FILTER (WHERE entry_ts > exit_ts) AS entry_after_exit,
      count(*) FILTER (WHERE response_code IS NULL OR response_code NOT IN ('A', 'R', 'D', 'P')) AS bad_response_code,
      count(*) FILTER (WHERE discount_amount IS NULL) AS null_discount,
      count(*) FILTER (WHERE discount_amount < 0) AS negative_discount,
      count(*) - count(DISTINCT txn_id) AS repeated_record,
      count(*) FILTER (WHERE posted_ts > exit_ts + INTERVAL 24 HOUR) AS late_posting
    FROM toll_txns
)
SELECT rule, CAST(bad_rows AS BIGINT) AS bad_rows
FROM flags UNPIVOT (bad_rows FOR rule IN (blank_tag, padded_tag, bad_exit_plaza, unlisted_exit_plaza,
    entry_after_exit, bad_response_code, null_discount, negative_discount, repeated_record, late_posting))
