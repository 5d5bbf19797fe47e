SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, '1' AS event_type, report_dt
FROM (
    SELECT DISTINCT * EXCLUDE (client_id, payment_no, amt, terminal)
    FROM ${client_paths}
    WHERE expired_passport OR blacklisted
)
