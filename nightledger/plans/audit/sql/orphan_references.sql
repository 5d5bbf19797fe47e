SELECT 'transaction_card' AS relation, f.card_num AS missing_key, count(*) AS n_rows
FROM fact_transactions f ANTI JOIN dim_cards c ON f.card_num = rtrim(c.card_num, ' ') GROUP BY 2
UNION ALL
SELECT 'transaction_terminal', terminal, count(*)
FROM fact_transactions ANTI JOIN dim_terminals ON terminal = terminal_id GROUP BY 2
UNION ALL
SELECT 'card_account', account_num, count(*)
FROM dim_cards ANTI JOIN dim_accounts USING (account_num) GROUP BY 2
UNION ALL
SELECT 'account_client', client, count(*)
FROM dim_accounts ANTI JOIN dim_clients ON client = client_id GROUP BY 2
