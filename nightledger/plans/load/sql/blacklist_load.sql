SELECT passport_num, entry_dt FROM fact_blacklist
UNION ALL
SELECT passport_num, entry_dt FROM ${blacklist_rows} WHERE entry_dt = file_date
