WITH cards AS (
    FROM dim_cards UNION ALL FROM ${cards_cycle} ANTI JOIN dim_cards USING (card_num)
), accounts AS (
    FROM dim_accounts UNION ALL FROM ${accounts_cycle} ANTI JOIN dim_accounts USING (account_num)
), in_force AS (
    SELECT DISTINCT ON (client_id, trans_id, trans_date)
        client_id, version, trans_id, trans_date, passport_num, passport_valid_to
    FROM ${transactions_load} t
    JOIN cards c ON rtrim(c.card_num, ' ') = t.card_num
    JOIN accounts USING (account_num)
    JOIN ${clients_history} h ON client_id = client
    WHERE oper_type = 'PAYMENT' AND oper_result = 'SUCCESS'
        AND (version = 1 OR effective_from <= trans_date)
    ORDER BY version DESC
)
SELECT client_id, version, trans_id, trans_date AS event_dt, passport_num AS passport,
    coalesce(trans_date > passport_valid_to, false) AS expired,
    coalesce(trans_date >= listed_since, false) AS blacklisted
FROM in_force
LEFT JOIN (SELECT passport_num, min(entry_dt) AS listed_since FROM fact_blacklist GROUP BY ALL) b
    USING (passport_num)
WHERE expired OR blacklisted
