SELECT DISTINCT * FROM fact_transactions
