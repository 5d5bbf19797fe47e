SELECT client_id, passport_num, phone, min(entry_dt) AS first_entry_dt,
    max(entry_dt) AS last_entry_dt, count(DISTINCT account_num) AS n_accounts,
    count(DISTINCT card_num) AS n_cards
FROM dim_clients
JOIN fact_blacklist USING (passport_num)
LEFT JOIN dim_accounts ON client = client_id
LEFT JOIN dim_cards USING (account_num)
GROUP BY ALL
