WITH suspect AS (
    SELECT client_id, payment_no, trans_date, amt, terminal, bool_or(expired_passport) AS expired,
        bool_or(ended_contract) AS ended, bool_or(blacklisted) AS listed
    FROM ${client_paths}
    WHERE payment_no IS NOT NULL AND (expired_passport OR ended_contract OR blacklisted)
    GROUP BY ALL
)
SELECT client_id, count(*) AS n_suspect, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS suspect_amt,
    min(trans_date) AS first_dt, max(trans_date) AS last_dt,
    count(DISTINCT terminal) AS n_terminals, bool_or(expired) AS expired_passport,
    bool_or(ended) AS ended_contract, bool_or(listed) AS blacklisted
FROM suspect
GROUP BY client_id
