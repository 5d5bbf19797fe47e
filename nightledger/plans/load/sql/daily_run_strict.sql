WITH faults AS (SELECT count(*) AS n FROM ${transactions_quarantine}),
stored_sizes AS (
    SELECT 'fact_transactions' AS table_name, count(*) AS row_count FROM fact_transactions
    UNION ALL SELECT 'fact_blacklist', count(*) FROM fact_blacklist
    UNION ALL SELECT 'dim_terminals', count(*) FROM dim_terminals
    UNION ALL SELECT 'dim_cards', count(*) FROM dim_cards
    UNION ALL SELECT 'dim_accounts', count(*) FROM dim_accounts
    UNION ALL SELECT 'dim_clients', count(*) FROM dim_clients
    UNION ALL SELECT 'rep_fraud', 0
),
outcomes AS (
    SELECT s.table_name, row_count, last_update_dt, false AS published
    FROM stored_sizes s
    LEFT JOIN load_marks m ON table_db = 'BANK' AND upper(s.table_name) = 'DIM_' || m.table_name
    UNION ALL
    SELECT table_name, row_count, last_update_dt, true FROM ${daily_run_restart}
)
SELECT *, (SELECT n FROM faults) AS bad_lines
FROM outcomes
WHERE published = (SELECT n = 0 FROM faults)
