-- Successful payments, numbered so that repeated rows can be told apart.
SELECT *, row_number() OVER (ORDER BY trans_id, trans_date, amt, card_num, terminal) AS payment_no
FROM fact_transactions
WHERE oper_type = 'PAYMENT' AND oper_result = 'SUCCESS'
