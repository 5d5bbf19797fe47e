SELECT DISTINCT client_id, trans_id, trans_date AS event_dt, passport_num AS passport, listed_since,
    (trans_date::DATE - listed_since)::INTEGER AS days_listed
FROM ${client_paths} p
JOIN (SELECT passport_num, min(entry_dt) AS listed_since FROM fact_blacklist GROUP BY ALL) b
    USING (passport_num)
WHERE trans_date >= listed_since
