-- Each payment once, with the reasons for which any of its links is suspect.
SELECT p.*, expired, ended, listed,
    coalesce(expired::INTEGER + ended::INTEGER + listed::INTEGER, 0) AS n_reasons
FROM ${payments} p
LEFT JOIN (
    SELECT payment_no, bool_or(expired_passport) AS expired, bool_or(ended_contract) AS ended,
        bool_or(blacklisted) AS listed
    FROM ${client_paths}
    GROUP BY payment_no
) reasons USING (payment_no)
