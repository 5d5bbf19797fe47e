-- Each client followed as far as possible through accounts and cards to payments.
SELECT person.* EXCLUDE (create_dt, update_dt), contract.account_num, valid_to,
    card.card_num AS stored_card, payment_no, trans_id, trans_date, amt, terminal,
    concat(last_name, ' ', first_name, ' ', patronymic) AS fio,
    trans_date::DATE + INTERVAL '1 day 13 minutes' AS report_dt,
    coalesce(trans_date > passport_valid_to, false) AS expired_passport,
    coalesce(trans_date > valid_to, false) AS ended_contract,
    coalesce(passport_num IN (SELECT passport_num FROM fact_blacklist), false) AS blacklisted
FROM dim_clients person
LEFT JOIN dim_accounts contract ON contract.client = person.client_id
LEFT JOIN dim_cards card ON card.account_num = contract.account_num
LEFT JOIN ${payments} payment ON payment.card_num = rtrim(card.card_num, ' ')
