WITH listed AS ${terminal_rows},
used AS (
    SELECT trans_date::DATE AS trans_day, terminal, amt,
        (SELECT max(s.file_date) FROM listed s WHERE s.file_date <= trans_date) AS snapshot_date
    FROM ${accepted_lines}
    WHERE terminal IS NOT NULL
)
SELECT trans_day, terminal, snapshot_date, count(*) AS n_operations,
    coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amt_total
FROM used
ANTI JOIN listed ON terminal_id = terminal AND file_date = snapshot_date
WHERE snapshot_date IS NOT NULL
    OR NOT EXISTS (SELECT 1 FROM dim_terminals d WHERE d.terminal_id = terminal)
GROUP BY ALL
