WITH pool AS (
    SELECT *, true AS is_stored FROM fact_transactions
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM ${accepted_lines}
)
SELECT trans_id, count(*) FILTER (is_stored) AS n_stored,
    count(*) FILTER (NOT is_stored) AS n_waiting,
    count(DISTINCT (trans_date, amt, card_num, oper_type, oper_result, terminal)) AS n_versions,
    n_versions > 1 AS conflict, min(trans_date) AS first_dt, max(trans_date) AS last_dt
FROM pool
GROUP BY trans_id
HAVING count(*) > 1
