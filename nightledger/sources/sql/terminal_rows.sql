-- The rows of dated terminal snapshots.
SELECT file_date, file_name, row_no,
    nullif(cells[1], '') AS terminal_id,
    nullif(cells[2], '') AS terminal_type,
    nullif(cells[3], '') AS terminal_city,
    nullif(cells[4], '') AS terminal_address,
    file_date::TIMESTAMP AS create_dt,
    NULL::TIMESTAMP AS update_dt
FROM ${named_rows}
WHERE feed = 'terminals' AND sheet_name = feed AND file_date IS NOT NULL AND row_no > 1
