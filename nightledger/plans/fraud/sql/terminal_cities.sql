-- The city of each terminal that has one.
SELECT terminal_id AS terminal, min(terminal_city) AS city
FROM dim_terminals
WHERE terminal_city IS NOT NULL
GROUP BY terminal_id
