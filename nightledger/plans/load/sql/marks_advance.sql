WITH staged AS (
    SELECT table_name, change_dt FROM ${source_increment}
    UNION ALL
    SELECT 'TERMINALS', create_dt FROM ${staged_terminals}
)
SELECT m.table_db, m.table_name, m.last_update_dt AS previous_dt,
    coalesce(max(change_dt), m.last_update_dt) AS last_update_dt, count(change_dt) AS n_staged
FROM load_marks m
LEFT JOIN staged s ON m.table_db = 'BANK' AND m.table_name = s.table_name
GROUP BY m.table_db, m.table_name, m.last_update_dt
