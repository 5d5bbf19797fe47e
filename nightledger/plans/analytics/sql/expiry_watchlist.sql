WITH owned AS (
    SELECT account_num, client_id, phone, valid_to, passport_valid_to,
        count(DISTINCT payment_no) AS n_payments
    FROM ${client_paths}
    WHERE account_num IS NOT NULL
    GROUP BY ALL
),
endings AS (
    SELECT *, 'contract' AS reason, valid_to AS ends_on FROM owned
    UNION ALL
    SELECT *, 'passport', passport_valid_to FROM owned
)
SELECT *
FROM (
    SELECT account_num, reason, client_id, phone, ends_on,
        (ends_on - (SELECT max(trans_date)::DATE FROM fact_transactions))::INTEGER AS days_left,
        n_payments
    FROM endings
)
WHERE days_left BETWEEN 1 AND 30
