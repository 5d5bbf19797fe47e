SELECT trans_date::DATE AS trans_day, sum(copies)::BIGINT AS n_before, count(*) AS n_after,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amt_total
FROM (SELECT *, count(*) AS copies FROM fact_transactions GROUP BY ALL)
GROUP BY ALL
