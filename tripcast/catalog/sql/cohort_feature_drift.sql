-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH latest AS (
    SELECT * FROM toll_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY posted_ts DESC) = 1
),
trips AS (
    SELECT * REPLACE (trim(tag_id) AS tag_id), CAST(exit_ts AS DATE) AS trip_date
    FROM latest
    WHERE coalesce(trim(tag_id), '') <> ''
),
windows(name, first_day, last_day) AS (
    VALUES ('earlier', DATE '2025-05-12', DATE '2025-05-18'), ('later', DATE '2025-05-19', DATE '2025-05-25')
),
-- A tag seen in the window is anchored at its last entry there, any other at the window's start.
cohort AS (
    SELECT w.name, e.entry_plaza_id AS plaza_id, e.tag_id,
           coalesce(max(CASE WHEN e.trip_date BETWEEN w.first_day AND w.last_day THEN e.trip_date END), w.first_day) AS anchor
    FROM windows w, trips e WHERE e.entry_plaza_id IS NOT NULL
    GROUP BY w.name, w.first_day, e.entry_plaza_id, e.tag_id
),
tags AS (
    SELECT c.name, c.plaza_id, c.tag_id,
           CASE WHEN c.anchor - max(t.trip_date) > 15 THEN 1 ELSE 0 END AS stale,
           coalesce(100.0 * count(DISTINCT t.trip_date) / (c.anchor - min(t.trip_date)), 0) AS density,
           max(CASE WHEN contains(t.reason_desc, 'Daily') THEN 1 ELSE 0 END) AS daily
    FROM cohort c LEFT JOIN trips t ON t.tag_id = c.tag_id AND t.trip_date >= DATE '2025-03-01' AND t.trip_date < c.anchor
    GROUP BY c.name, c.plaza_id, c.tag_id, c.anchor
)
SELECT plaza_id, count(*) FILTER (name = 'later') AS tags,
       avg(stale) FILTER (name = 'earlier') AS stale_share_earlier, avg(stale) FILTER (name = 'later') AS stale_share_later,
       stale_share_later - stale_share_earlier AS stale_share_change,
       avg(density) FILTER (name = 'earlier') AS mean_density_earlier, avg(density) FILTER (name = 'later') AS mean_density_later,
       mean_density_later - mean_density_earlier AS mean_density_change,
       avg(daily) FILTER (name = 'earlier') AS daily_pass_share_earlier, avg(daily) FILTER (name = 'later') AS daily_pass_share_later,
       daily_pass_share_later - daily_pass_share_earlier AS daily_pass_share_change
FROM tags GROUP BY plaza_id
