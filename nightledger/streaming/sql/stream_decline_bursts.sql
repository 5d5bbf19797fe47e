WITH instants AS (
    SELECT card_num, trans_date, count(DISTINCT trans_id) AS n,
        trans_date > lag(trans_date) OVER (PARTITION BY card_num ORDER BY trans_date)
            + INTERVAL 20 MINUTE AS breaks
    FROM fact_transactions
    WHERE card_num IS NOT NULL AND oper_result <> 'SUCCESS'
    GROUP BY card_num, trans_date
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY card_num ORDER BY trans_date) AS burst
    FROM instants
)
SELECT card_num, min(trans_date) AS first_dt, max(trans_date) AS last_dt,
    sum(n)::BIGINT AS n_failures
FROM numbered
GROUP BY card_num, burst
HAVING sum(n) >= 3
