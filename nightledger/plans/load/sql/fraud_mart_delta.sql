SELECT event_dt, passport, fio, phone, event_type, report_dt,
    count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_after
FROM (
    SELECT *, false AS is_new FROM ${fraud_mart}
    UNION ALL
    SELECT *, true FROM ${daily_run}
)
GROUP BY ALL
HAVING n_before <> n_after
