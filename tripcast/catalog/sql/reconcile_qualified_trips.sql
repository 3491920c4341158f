-- What this query returns, stated in DuckDB SQL over the tables registered as views by name.
WITH latest AS (
    SELECT * FROM toll_txns
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY posted_ts DESC) = 1
),
docs AS (
    SELECT q.txn_id, count(*) AS documents,
           bool_or(trim(q.tag_id) IS DISTINCT FROM trim(t.tag_id) OR q.exit_plaza_id IS DISTINCT FROM t.exit_plaza_id
                   OR q.exit_ts IS DISTINCT FROM t.exit_ts OR q.posted_ts IS DISTINCT FROM t.posted_ts) AS differs
    FROM qualified_trips q LEFT JOIN latest t ON t.txn_id = q.txn_id
    GROUP BY q.txn_id
),
sold AS (SELECT txn_id, coalesce(response_code = 'A', false) AND coalesce(trim(tag_id), '') <> '' AS accepted FROM latest),
found AS (
    SELECT txn_id, 'missing' AS problem FROM sold WHERE accepted AND txn_id NOT IN (SELECT txn_id FROM docs)
    UNION ALL SELECT txn_id, 'repeated' FROM docs WHERE documents > 1
    UNION ALL SELECT txn_id, 'unknown' FROM docs WHERE txn_id NOT IN (SELECT txn_id FROM sold)
    UNION ALL SELECT txn_id, 'changed' FROM docs WHERE differs AND txn_id IN (SELECT txn_id FROM sold)
    UNION ALL SELECT txn_id, 'not_accepted' FROM docs WHERE txn_id IN (SELECT txn_id FROM sold WHERE NOT accepted)
)
SELECT f.txn_id, coalesce(any_value(d.documents), 0) AS documents, list(f.problem ORDER BY f.problem) AS problems
FROM found f LEFT JOIN docs d ON d.txn_id = f.txn_id
GROUP BY f.txn_id
