WITH next_transactions AS ${transactions_load},
next_blacklist AS ${blacklist_load},
next_cards AS ${cards_cycle},
next_accounts AS ${accounts_cycle},
next_clients AS ${clients_cycle}
SELECT *
FROM (
    WITH fact_transactions AS (SELECT * FROM next_transactions),
    fact_blacklist AS (SELECT * FROM next_blacklist),
    dim_cards AS (SELECT * FROM next_cards),
    dim_accounts AS (SELECT * FROM next_accounts),
    dim_clients AS (SELECT * FROM next_clients)
    SELECT * FROM ${fraud_mart}
)
