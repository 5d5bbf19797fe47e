SELECT * FROM fact_transactions
UNION ALL
SELECT * EXCLUDE (file_name, file_date, row_no, arrived_at) FROM ${accepted_lines}
WHERE file_date IS NOT NULL
    AND file_name IN (SELECT file_name FROM ${drop_header_check} WHERE status = 'ok')
