WITH RECURSIVE listed AS (
    SELECT DISTINCT rtrim(stored_card, ' ') AS card_num FROM ${client_paths} WHERE blacklisted
),
visits AS (
    SELECT DISTINCT f.card_num, terminal, (listed.card_num IS NOT NULL)::INTEGER AS base
    FROM fact_transactions f
    LEFT JOIN listed ON listed.card_num = f.card_num
    WHERE f.card_num IS NOT NULL AND terminal IS NOT NULL
),
risks(step, terminal, risk) AS (
    SELECT 1, terminal, avg(base) FROM visits GROUP BY terminal
    UNION ALL
    SELECT step + 1, terminal, avg(card_risk)
    FROM visits
    JOIN (
        SELECT step, card_num, 0.15 * base + 0.85 * avg(risk) AS card_risk
        FROM risks
        JOIN visits USING (terminal)
        WHERE step < 10
        GROUP BY step, card_num, base
    ) cards USING (card_num)
    GROUP BY step, terminal
)
SELECT terminal, count(*) AS n_cards, sum(base)::BIGINT AS n_listed_cards, risk
FROM visits
JOIN risks USING (terminal)
WHERE step = 10
GROUP BY terminal, risk
