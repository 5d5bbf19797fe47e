-- Every key of the three bank-fed dimensions and their sources, with what would align them.
WITH stored AS (
    SELECT 'CARDS' AS table_name, card_num AS business_key, [account_num] AS old FROM dim_cards
    UNION ALL
    SELECT 'ACCOUNTS', account_num, [valid_to::TEXT, client] FROM dim_accounts
    UNION ALL
    SELECT 'CLIENTS', client_id, [last_name, first_name, patronymic, date_of_birth::TEXT,
        passport_num, passport_valid_to::TEXT, phone] FROM dim_clients
),
source AS (
    SELECT 'CARDS' AS table_name, card_num AS business_key, [account] AS new FROM bank_cards
    UNION ALL
    SELECT 'ACCOUNTS', account, [valid_to::TEXT, client] FROM bank_accounts
    UNION ALL
    SELECT 'CLIENTS', client_id, [last_name, first_name, patronymic, date_of_birth::TEXT,
        passport_num, passport_valid_to::TEXT, phone] FROM bank_clients
)
SELECT table_name, business_key, change_dt, coalesce(change_dt >= mark, false) AS is_staged,
    CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
        WHEN old IS DISTINCT FROM new THEN 'update' ELSE 'keep' END AS action
FROM (SELECT * FROM stored FULL JOIN source USING (table_name, business_key)) paired
LEFT JOIN ${source_keys} k USING (table_name, business_key)
LEFT JOIN ${bank_marks} m USING (table_name)
