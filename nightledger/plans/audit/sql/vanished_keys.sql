WITH staged AS ${staged_terminals}
SELECT table_name, business_key, 1::BIGINT AS n_rows FROM ${merge_preview} WHERE action = 'delete'
UNION ALL
SELECT 'TERMINALS', terminal_id, count(*)
FROM dim_terminals
ANTI JOIN staged USING (terminal_id)
WHERE terminal_id IS NOT NULL AND EXISTS (SELECT 1 FROM staged)
GROUP BY terminal_id
