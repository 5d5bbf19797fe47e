WITH loads AS (
    SELECT card_num, trans_date,
        count(*) OVER (
            PARTITION BY card_num ORDER BY trans_date
            RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW
        ) AS n
    FROM (SELECT DISTINCT card_num, trans_id, trans_date FROM fact_transactions)
    WHERE card_num IS NOT NULL
)
SELECT card_num, trans_date::DATE AS trans_day, max(n) AS peak_count,
    first(trans_date ORDER BY n DESC, trans_date) AS peak_dt, count(*) AS n_operations
FROM loads
GROUP BY ALL
HAVING max(n) >= 5
