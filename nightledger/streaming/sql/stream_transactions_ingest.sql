SELECT * EXCLUDE (file_date, arrived_at) FROM ${accepted_lines}
