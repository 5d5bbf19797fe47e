SELECT DISTINCT passport_num, entry_dt, trans_id, trans_date
FROM ${client_paths} p
JOIN fact_blacklist USING (passport_num)
WHERE trans_date::DATE BETWEEN entry_dt - 7 AND entry_dt
