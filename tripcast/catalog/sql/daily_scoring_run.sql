-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH days AS (SELECT DATE '2025-05-20' + CAST(i AS INTEGER) AS as_of FROM range(7) r(i)),
known AS (
    SELECT d.as_of, t.* FROM days d JOIN toll_txns t ON CAST(t.posted_ts AS DATE) <= d.as_of
    QUALIFY row_number() OVER (PARTITION BY d.as_of, txn_id ORDER BY posted_ts DESC) = 1
),
trips AS (
    SELECT * REPLACE (trim(tag_id) AS tag_id), CAST(exit_ts AS DATE) AS trip_date
    FROM known WHERE coalesce(trim(tag_id), '') <> '' AND CAST(exit_ts AS DATE) BETWEEN DATE '2025-03-01' AND as_of - 1
),
docs AS (
    SELECT d.as_of, trim(tag_id) AS tag_id, exit_plaza_id AS plaza_id, CAST(posted_ts AS DATE) AS p
    FROM days d JOIN qualified_trips q ON CAST(q.posted_ts AS DATE) BETWEEN d.as_of - 7 AND d.as_of
    WHERE exit_plaza_id IN (SELECT plaza_id FROM toll_plazas)
),
grid AS (
    SELECT as_of, tag_id, plaza_id,
           max(CASE WHEN p = as_of - 7 THEN 1 ELSE 0 END) AS travelled_1,
           max(CASE WHEN p = as_of - 6 THEN 1 ELSE 0 END) AS travelled_2,
           max(CASE WHEN p = as_of - 5 THEN 1 ELSE 0 END) AS travelled_3,
           max(CASE WHEN p = as_of - 4 THEN 1 ELSE 0 END) AS travelled_4,
           max(CASE WHEN p = as_of - 3 THEN 1 ELSE 0 END) AS travelled_5,
           max(CASE WHEN p = as_of - 2 THEN 1 ELSE 0 END) AS travelled_6,
           max(CASE WHEN p = as_of - 1 THEN 1 ELSE 0 END) AS travelled_7
    FROM docs GROUP BY as_of, tag_id, plaza_id
),
history AS (
    SELECT as_of, tag_id, count(DISTINCT trip_date) AS unique_days, as_of - max(trip_date) AS min_days, as_of - min(trip_date) AS max_days,
           max(CASE WHEN contains(reason_desc, 'Daily') THEN 1 ELSE 0 END) AS daily_pass
    FROM trips GROUP BY as_of, tag_id
),
discounts AS (
    SELECT as_of, tag_id, exit_plaza_id AS plaza_id, max(CASE WHEN discount_amount > 0 THEN 1 ELSE 0 END) AS discount_applied
    FROM trips WHERE exit_plaza_id IS NOT NULL GROUP BY as_of, tag_id, exit_plaza_id
)
SELECT as_of, tag_id, plaza_id,
       1.0 / (1.0 + exp(-(4.4259 * CAST(unique_days AS DOUBLE) / max_days - 1.962858 * (CASE WHEN min_days > 15 THEN 1 ELSE 0 END)
             - 0.352331 * travelled_1 + 0.20997 * travelled_2 + 0.194127 * travelled_3
             + 0.186123 * travelled_4 + 0.105154 * travelled_5 + 0.19696 * travelled_6
             + 0.274139 * travelled_7 + 0.280865 * daily_pass + 0.15187 * discount_applied))) AS probability
FROM grid JOIN history USING (as_of, tag_id) JOIN discounts USING (as_of, tag_id, plaza_id)
