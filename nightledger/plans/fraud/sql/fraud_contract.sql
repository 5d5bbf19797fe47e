SELECT trans_date AS event_dt, passport_num AS passport, fio, phone, '2' AS event_type, report_dt
FROM ${client_paths}
WHERE ended_contract
