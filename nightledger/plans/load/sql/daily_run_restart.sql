WITH sizes AS (
    SELECT 'fact_transactions' AS table_name, count(*) AS row_count, sum(amt) AS amt_total
    FROM ${transactions_load}
    UNION ALL SELECT 'fact_blacklist', count(*), NULL FROM ${blacklist_load}
    UNION ALL SELECT 'dim_terminals', count(*), NULL FROM ${terminals_cycle}
    UNION ALL SELECT 'dim_cards', count(*), NULL FROM ${cards_cycle}
    UNION ALL SELECT 'dim_accounts', count(*), NULL FROM ${accounts_cycle}
    UNION ALL SELECT 'dim_clients', count(*), NULL FROM ${clients_cycle}
    UNION ALL SELECT 'rep_fraud', count(*), NULL FROM ${daily_run}
)
SELECT s.table_name, row_count, last_update_dt, amt_total::DECIMAL(28, 2) AS amt_total
FROM sizes s
LEFT JOIN ${marks_advance} m ON table_db = 'BANK' AND upper(s.table_name) = 'DIM_' || m.table_name
