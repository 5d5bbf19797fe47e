-- Drop rows with the feed and the date that their file name gives.
WITH fed AS (
    SELECT *,
        CASE
            WHEN file_name GLOB 'transactions_*.txt' THEN 'transactions'
            WHEN file_name GLOB 'passport_blacklist_*.xlsx' THEN 'blacklist'
            WHEN file_name GLOB 'terminals_*.xlsx' THEN 'terminals'
        END AS feed,
        regexp_extract(file_name, '^(transactions|passport_blacklist|terminals)_([0-9]{8})', 2)
            AS stamp
    FROM drop_rows
)
SELECT * EXCLUDE (stamp),
    CASE WHEN feed IS NOT NULL AND right(stamp, 4) <> '0000'
        THEN try_strptime(stamp, '%d%m%Y')::DATE END AS file_date
FROM fed
