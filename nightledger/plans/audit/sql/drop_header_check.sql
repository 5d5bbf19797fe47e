WITH headers AS (
    SELECT file_name, feed,
        max(CASE
            WHEN feed = 'transactions' AND sheet_name IS NULL THEN string_split(raw_line, ';')
            WHEN feed <> 'transactions' AND sheet_name = feed THEN cells
        END) FILTER (row_no = 1) AS header,
        CASE feed
            WHEN 'transactions' THEN ['trans_id', 'transaction_date', 'amt', 'card_num',
                'oper_type', 'oper_result', 'terminal']
            WHEN 'blacklist' THEN ['date', 'passport']
            ELSE ['terminal_id', 'terminal_type', 'terminal_city', 'terminal_address']
        END AS expected
    FROM ${named_rows}
    WHERE feed IS NOT NULL
    GROUP BY file_name, feed
)
SELECT file_name, feed,
    CASE
        WHEN header IS NULL THEN 'missing'
        WHEN header IS NOT DISTINCT FROM expected THEN 'ok'
        WHEN len(header) = len(expected) AND list_has_all(header, expected) THEN 'reordered'
        ELSE 'different'
    END AS status,
    len(header)::INTEGER AS n_columns
FROM headers
