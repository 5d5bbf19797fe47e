-- Transaction lines split into fields, with the first check that each fails.
SELECT file_name, file_date, row_no, arrived_at, raw_line, f,
    CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'trans_id'
        WHEN f[2] LIKE '0000%' OR length(f[2]) <> 19
            OR strftime(try_cast(f[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[2]
            THEN 'trans_date'
        WHEN NOT regexp_full_match(f[3], '(-?[0-9]{1,16}(,[0-9]{1,2})?)?') THEN 'amt'
    END AS reason
FROM (SELECT *, string_split(raw_line, ';') AS f FROM ${named_rows})
WHERE feed = 'transactions' AND sheet_name IS NULL AND row_no > 1 AND raw_line <> ''
