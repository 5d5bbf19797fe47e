WITH positive AS (SELECT * FROM ${payments} WHERE amt > 0),
usual AS (
    SELECT card_num, list(amt ORDER BY amt)[(count(*) + 1) // 2] AS median_amt,
        count(*) AS n_payments
    FROM positive
    GROUP BY card_num
)
SELECT card_num, trans_id, trans_date, amt, median_amt, n_payments
FROM positive
JOIN usual USING (card_num)
WHERE n_payments >= 10 AND amt > 10 * median_amt::DECIMAL(28, 2)
