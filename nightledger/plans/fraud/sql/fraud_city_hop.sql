WITH uses AS (
    SELECT DISTINCT card_num, trans_id, trans_date, city, date_trunc('hour', trans_date) AS hour
    FROM fact_transactions
    JOIN ${terminal_cities} c USING (terminal)
),
visible AS (SELECT *, unnest([hour, hour + INTERVAL 1 HOUR]) AS visible_in FROM uses)
SELECT a.card_num, a.trans_id, a.trans_date, a.city, max(b.trans_date) AS other_dt
FROM uses a
JOIN visible b ON a.card_num = b.card_num AND a.hour = b.visible_in
WHERE a.city <> b.city AND b.trans_date BETWEEN a.trans_date - INTERVAL 1 HOUR AND a.trans_date
GROUP BY ALL
