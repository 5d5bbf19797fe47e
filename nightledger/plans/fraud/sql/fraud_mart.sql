SELECT * FROM ${fraud_passport}
UNION ALL
SELECT * FROM ${fraud_contract}
