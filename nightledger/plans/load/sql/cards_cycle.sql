WITH changed AS (
    SELECT card_num, account AS account_num, create_dt, update_dt
    FROM bank_cards s
    WHERE card_num IN (SELECT business_key FROM ${source_increment} WHERE table_name = 'CARDS')
        AND NOT EXISTS (
            SELECT 1 FROM dim_cards d
            WHERE d.card_num = s.card_num AND d.account_num IS NOT DISTINCT FROM s.account
        )
)
SELECT * FROM changed
UNION ALL
SELECT * FROM dim_cards
WHERE card_num IN (SELECT card_num FROM bank_cards EXCEPT SELECT card_num FROM changed)
