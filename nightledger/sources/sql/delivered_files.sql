-- One row per delivered file.
SELECT file_name, feed, file_date, count(*) AS n_rows, max(arrived_at) AS arrived_at,
    coalesce(
        feed = 'transactions' OR (file_date IS NOT NULL AND bool_or(sheet_name = feed)), false
    ) AS loadable
FROM ${named_rows}
GROUP BY file_name, feed, file_date
