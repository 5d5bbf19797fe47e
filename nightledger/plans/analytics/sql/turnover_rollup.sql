WITH operations AS (
    SELECT *, trans_date::DATE AS trans_day
    FROM fact_transactions
    LEFT JOIN ${terminal_cities} c USING (terminal)
    WHERE oper_result = 'SUCCESS'
)
SELECT (3 - grouping(trans_day) - grouping(city) - grouping(oper_type))::INTEGER AS depth,
    trans_day, city, oper_type, count(*) AS n_operations,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amt_total, count(DISTINCT card_num) AS n_cards
FROM operations
GROUP BY ROLLUP (trans_day, city, oper_type)
HAVING count(*) > 0
