SELECT *
FROM ${fraud_mart}
WHERE event_dt::DATE = (SELECT max(trans_date)::DATE FROM fact_transactions)
