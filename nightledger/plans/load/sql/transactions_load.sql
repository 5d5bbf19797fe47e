SELECT * FROM fact_transactions
UNION ALL
SELECT * EXCLUDE (file_name, file_date, row_no, arrived_at) FROM ${accepted_lines}
