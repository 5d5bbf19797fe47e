WITH no_transactions AS (SELECT * FROM fact_transactions WHERE false),
no_blacklist AS (SELECT * FROM fact_blacklist WHERE false),
no_terminals AS (SELECT * FROM dim_terminals WHERE false),
no_cards AS (SELECT * FROM dim_cards WHERE false),
no_accounts AS (SELECT * FROM dim_accounts WHERE false),
no_clients AS (SELECT * FROM dim_clients WHERE false)
SELECT table_name, row_count, last_update_dt
FROM (
    WITH fact_transactions AS (SELECT * FROM no_transactions),
    fact_blacklist AS (SELECT * FROM no_blacklist),
    dim_terminals AS (SELECT * FROM no_terminals),
    dim_cards AS (SELECT * FROM no_cards),
    dim_accounts AS (SELECT * FROM no_accounts),
    dim_clients AS (SELECT * FROM no_clients),
    load_marks AS (
        SELECT 'BANK' AS table_db,
            unnest(['TERMINALS', 'CARDS', 'ACCOUNTS', 'CLIENTS']) AS table_name,
            NULL::TIMESTAMP AS last_update_dt
    )
    SELECT * FROM ${daily_run_restart}
)
