WITH fact_transactions AS ${accepted_lines},
paths AS (SELECT * FROM ${client_paths} WHERE payment_no IS NOT NULL)
SELECT trans_id, trans_date AS event_dt, client_id, '1' AS event_type, passport_num AS passport,
    phone
FROM paths
WHERE expired_passport OR blacklisted
UNION
SELECT trans_id, trans_date, client_id, '2', passport_num, phone FROM paths WHERE ended_contract
