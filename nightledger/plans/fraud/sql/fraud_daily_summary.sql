SELECT trans_date::DATE AS trans_day, count(*) AS n_payments,
    count(*) FILTER (expired) AS n_expired_passport,
    count(*) FILTER (ended) AS n_ended_contract,
    count(*) FILTER (listed) AS n_blacklisted,
    count(*) FILTER (n_reasons > 0) AS n_suspect,
    count(*) FILTER (n_reasons > 1) AS n_several,
    coalesce(sum(amt) FILTER (n_reasons > 0), 0)::DECIMAL(28, 2) AS suspect_amt,
    n_suspect / n_payments AS suspect_share
FROM ${flagged_payments}
GROUP BY trans_day
