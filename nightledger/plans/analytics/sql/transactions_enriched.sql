WITH best_cards AS (
    SELECT rtrim(card_num, ' ') AS number, account_num
    FROM dim_cards
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(card_num)) = 1
)
SELECT f.*, b.account_num, valid_to, client AS client_id, passport_num, passport_valid_to,
    coalesce(passport_num IN (SELECT passport_num FROM fact_blacklist), false) AS blacklisted, city
FROM fact_transactions f
LEFT JOIN best_cards b ON b.number = f.card_num
LEFT JOIN dim_accounts a ON a.account_num = b.account_num
LEFT JOIN dim_clients p ON p.client_id = a.client
LEFT JOIN ${terminal_cities} c ON c.terminal = f.terminal
