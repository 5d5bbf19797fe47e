SELECT passport_num, min(entry_dt) AS entry_dt, min(file_date) AS first_file_date,
    max(file_date) AS last_file_date
FROM ${blacklist_rows} r
WHERE passport_num IS NOT NULL AND r.entry_dt IS NOT NULL
GROUP BY passport_num
