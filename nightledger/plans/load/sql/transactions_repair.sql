WITH mended AS (
    SELECT file_name, row_no, arrived_at, NULL::TEXT AS sheet_name,
        if(regexp_matches(f[3], '^-?[0-9]{1,3}( [0-9]{3})+([,.]|$)'),
            replace(f[3], ' ', ''), f[3]) AS amount,
        concat_ws(';', f[1],
            regexp_replace(f[2], '^([0-9]{2})\.([0-9]{2})\.([0-9]{4})', '\3-\2-\1'),
            replace(amount, '.', ','), f[4], f[5], f[6], f[7]) AS raw_line
    FROM (SELECT * EXCLUDE (raw_line) FROM ${checked_lines})
    WHERE reason IS NOT NULL AND (len(f) = 7 OR f[8:] = [''])
)
SELECT *
FROM (
    WITH drop_rows AS (SELECT * FROM mended)
    SELECT * EXCLUDE (file_date, arrived_at) FROM ${accepted_lines}
)
