WITH changed AS (
    SELECT account AS account_num, valid_to, client, create_dt, update_dt
    FROM bank_accounts s
    WHERE account IN (SELECT business_key FROM ${source_increment} WHERE table_name = 'ACCOUNTS')
        AND NOT EXISTS (
            SELECT 1 FROM dim_accounts d
            WHERE d.account_num = s.account
                AND (d.valid_to, d.client) IS NOT DISTINCT FROM (s.valid_to, s.client)
        )
)
SELECT * FROM changed
UNION ALL
SELECT * FROM dim_accounts
WHERE account_num IN (SELECT account FROM bank_accounts EXCEPT SELECT account_num FROM changed)
