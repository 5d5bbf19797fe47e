WITH counts AS (
    SELECT city, terminal, count(*) FILTER (n_reasons > 0) AS n_suspect, count(*) AS n_payments
    FROM ${flagged_payments} p
    JOIN ${terminal_cities} c USING (terminal)
    GROUP BY city, terminal
)
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY n_suspect DESC, terminal))::INTEGER AS place,
    terminal, n_suspect, n_payments
FROM counts
WHERE n_suspect > 0
QUALIFY place <= 10
