WITH states AS (
    SELECT *, 1 AS step FROM dim_clients
    UNION ALL
    SELECT *, 2 FROM ${changed_clients}
),
started AS (
    SELECT client_id, (row_number() OVER life)::INTEGER AS version,
        * EXCLUDE (client_id, create_dt, update_dt, step),
        max(coalesce(update_dt, create_dt, TIMESTAMP '1900-01-01')) OVER life AS effective_from
    FROM states
    WINDOW life AS (PARTITION BY client_id ORDER BY step)
),
ended AS (
    SELECT *,
        coalesce(
            lead(effective_from) OVER (PARTITION BY client_id ORDER BY version),
            CASE WHEN client_id NOT IN (SELECT client_id FROM bank_clients)
                THEN TIMESTAMP '2024-03-03 00:13:00' END
        ) AS effective_to
    FROM started
)
SELECT *, effective_to IS NULL AS is_current FROM ended
