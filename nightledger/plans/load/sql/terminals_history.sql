SELECT terminal_id, state[1] AS terminal_type, state[2] AS terminal_city,
    state[3] AS terminal_address, file_date AS effective_from,
    lead(file_date) OVER (PARTITION BY terminal_id ORDER BY file_date) AS effective_to
FROM ${terminal_states}
WHERE state IS DISTINCT FROM previous_state
QUALIFY state IS NOT NULL
