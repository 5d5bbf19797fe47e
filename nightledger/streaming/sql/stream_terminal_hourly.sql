SELECT terminal, date_trunc('hour', trans_date) AS hour_start, count(*) AS n_operations,
    count(*) FILTER (oper_result <> 'SUCCESS') AS n_failed,
    coalesce(sum(amt) FILTER (oper_type = 'PAYMENT' AND oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2)
        AS payment_amt
FROM fact_transactions
GROUP BY ALL
