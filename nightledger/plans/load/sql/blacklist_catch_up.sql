SELECT passport_num, entry_dt, min(file_date) AS first_file_date,
    min(file_date) > entry_dt AS missed
FROM ${blacklist_rows} r
ANTI JOIN fact_blacklist USING (passport_num, entry_dt)
WHERE passport_num IS NOT NULL AND entry_dt <= file_date
GROUP BY passport_num, entry_dt
