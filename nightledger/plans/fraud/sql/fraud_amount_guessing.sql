WITH attempts AS (
    SELECT DISTINCT card_num, trans_date, trans_id, amt, oper_result
    FROM fact_transactions
    WHERE card_num IS NOT NULL AND amt IS NOT NULL AND oper_result IS NOT NULL
)
SELECT card_num, trans_id, trans_date, amt,
    lag(trans_date, 3) OVER card AS first_dt, lag(amt, 3) OVER card AS first_amt
FROM attempts
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date, trans_id, amt, oper_result)
QUALIFY oper_result = 'SUCCESS'
    AND lag(oper_result, 1) OVER card <> 'SUCCESS'
    AND lag(oper_result, 2) OVER card <> 'SUCCESS'
    AND lag(oper_result, 3) OVER card <> 'SUCCESS'
    AND amt < lag(amt, 1) OVER card
    AND lag(amt, 1) OVER card < lag(amt, 2) OVER card
    AND lag(amt, 2) OVER card < first_amt
    AND first_dt >= trans_date - INTERVAL 20 MINUTE
