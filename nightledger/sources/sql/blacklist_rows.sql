-- The entries of dated blacklist files.
SELECT file_date,
    CASE WHEN regexp_full_match(cells[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND cells[1] NOT LIKE '0000%' THEN try_cast(cells[1] AS DATE) END AS entry_dt,
    nullif(cells[2], '') AS passport_num
FROM ${named_rows}
WHERE feed = 'blacklist' AND sheet_name = feed AND file_date IS NOT NULL AND row_no > 1
