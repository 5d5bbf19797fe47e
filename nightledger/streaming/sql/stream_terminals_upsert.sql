SELECT terminal_id, terminal_type, terminal_city, terminal_address,
    min(file_date) OVER (PARTITION BY terminal_id) AS first_seen, file_date AS last_seen,
    file_date = max(file_date) OVER () AS active
FROM ${terminal_rows}
WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY terminal_id ORDER BY file_date DESC, file_name DESC, row_no DESC
) = 1
