WITH files AS (SELECT * FROM ${delivered_files} WHERE file_date IS NOT NULL),
calendar AS (
    SELECT feed, unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE
        AS file_date
    FROM files
    GROUP BY feed
)
SELECT feed, file_date, count(file_name) AS n_files, max(arrived_at) AS last_arrival,
    CASE
        WHEN n_files = 0 THEN 'missing'
        WHEN last_arrival > file_date + INTERVAL '1 day 13 minutes' THEN 'late'
        ELSE 'on_time'
    END AS status
FROM calendar
LEFT JOIN files USING (feed, file_date)
GROUP BY feed, file_date
