-- Well-formed transaction lines, typed.
SELECT file_name, file_date, row_no, arrived_at,
    try_cast(f[1] AS BIGINT) AS trans_id,
    try_cast(f[2] AS TIMESTAMP) AS trans_date,
    try_cast(replace(f[3], ',', '.') AS DECIMAL(18, 2)) AS amt,
    nullif(f[4], '') AS card_num,
    nullif(f[5], '') AS oper_type,
    nullif(f[6], '') AS oper_result,
    nullif(f[7], '') AS terminal
FROM ${checked_lines}
WHERE reason IS NULL
