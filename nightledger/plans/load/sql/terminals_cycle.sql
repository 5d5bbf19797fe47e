WITH staged AS ${staged_terminals},
winners AS (
    SELECT * EXCLUDE (file_date, file_name, row_no)
    FROM staged
    QUALIFY terminal_id IS NULL OR row_number() OVER (
        PARTITION BY terminal_id ORDER BY file_date DESC, file_name DESC, row_no DESC
    ) = 1
),
matched AS (
    SELECT CASE
        WHEN [d.terminal_type, d.terminal_city, d.terminal_address]
            IS DISTINCT FROM [w.terminal_type, w.terminal_city, w.terminal_address]
        THEN w ELSE d END AS chosen
    FROM dim_terminals d
    JOIN winners w ON d.terminal_id = w.terminal_id
)
SELECT chosen.* FROM matched
UNION ALL
SELECT * FROM winners ANTI JOIN dim_terminals USING (terminal_id)
UNION ALL
SELECT * FROM dim_terminals WHERE terminal_id IS NULL OR NOT EXISTS (SELECT 1 FROM staged)
