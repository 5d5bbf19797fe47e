WITH delivered AS ${blacklist_rows},
newest AS (SELECT * FROM delivered WHERE file_date = (SELECT max(file_date) FROM delivered))
SELECT b.passport_num, max(b.entry_dt) AS last_entry_dt,
    (SELECT max(file_date) FROM delivered d WHERE d.passport_num = b.passport_num) AS last_listed,
    (SELECT count(*) FROM dim_clients c WHERE c.passport_num = b.passport_num) AS n_clients
FROM fact_blacklist b
ANTI JOIN newest USING (passport_num)
WHERE b.passport_num IS NOT NULL
GROUP BY b.passport_num
HAVING max(b.entry_dt) <= (SELECT max(file_date) FROM delivered)
