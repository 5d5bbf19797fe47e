SELECT l.file_name, l.row_no, trans_id, trans_date, terminal, t.file_date AS snapshot_date,
    terminal_city, terminal_address
FROM ${accepted_lines} l
LEFT JOIN ${terminal_rows} t ON terminal_id = terminal AND t.file_date <= trans_date::DATE
QUALIFY row_number() OVER (
    PARTITION BY l.file_name, l.row_no ORDER BY t.file_date DESC, t.file_name DESC, t.row_no DESC
) = 1
