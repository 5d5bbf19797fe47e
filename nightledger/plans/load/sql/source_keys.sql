-- Every key of the three bank tables with its change time.
SELECT 'CARDS' AS table_name, card_num AS business_key, coalesce(update_dt, create_dt) AS change_dt
FROM bank_cards
UNION ALL
SELECT 'ACCOUNTS', account, coalesce(update_dt, create_dt) FROM bank_accounts
UNION ALL
SELECT 'CLIENTS', client_id, coalesce(update_dt, create_dt) FROM bank_clients
