SELECT file_date, terminal_id, previous_date,
    CASE WHEN previous_state IS NULL THEN 'added' WHEN state IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    previous_state[1] AS old_type, previous_state[2] AS old_city, previous_state[3] AS old_address,
    state[1] AS new_type, state[2] AS new_city, state[3] AS new_address
FROM ${terminal_states}
WHERE previous_date IS NOT NULL AND state IS DISTINCT FROM previous_state
