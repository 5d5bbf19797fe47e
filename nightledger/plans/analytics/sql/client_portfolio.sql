WITH paths AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, payment_no) AS copy FROM ${client_paths}
)
SELECT client_id, count(DISTINCT account_num) AS n_accounts, count(DISTINCT stored_card) AS n_cards,
    count(stored_card) FILTER (payment_no IS NULL) AS n_idle_cards,
    count(DISTINCT payment_no) AS n_payments,
    coalesce(sum(amt) FILTER (copy = 1), 0)::DECIMAL(28, 2) AS amt_total,
    max(trans_date) AS last_payment_dt
FROM paths
GROUP BY client_id
