WITH cells AS (
    SELECT 'bank_clients' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM bank_clients)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_accounts', *
    FROM (SELECT COLUMNS(*)::TEXT FROM bank_accounts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_cards', *
    FROM (SELECT COLUMNS(*)::TEXT FROM bank_cards)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells
),
declared AS (
    SELECT 'bank_clients' AS table_name, column_name, column_type FROM (DESCRIBE bank_clients)
    UNION ALL SELECT 'bank_accounts', column_name, column_type FROM (DESCRIBE bank_accounts)
    UNION ALL SELECT 'bank_cards', column_name, column_type FROM (DESCRIBE bank_cards)
)
SELECT table_name, column_name, count(copies) AS n_rows, count(copies) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct, coalesce(max(copies), 0) AS top_count,
    CASE WHEN column_type = 'VARCHAR'
        THEN count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') END AS n_padded,
    CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INTEGER END AS max_length
FROM declared
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
