WITH operations AS (
    SELECT *, false AS is_new FROM fact_transactions
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM ${accepted_lines}
)
SELECT trans_date::DATE AS trans_day, terminal, count(*) AS n_payments,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amt_total, count(*) FILTER (is_new) AS n_new
FROM operations
WHERE oper_type = 'PAYMENT' AND oper_result = 'SUCCESS'
GROUP BY ALL
