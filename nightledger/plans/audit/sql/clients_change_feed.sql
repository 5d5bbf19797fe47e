WITH olds AS (
    UNPIVOT (
        SELECT client_id AS id, COLUMNS(* EXCLUDE (create_dt, update_dt))::TEXT FROM dim_clients
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE old_value
),
news AS (
    UNPIVOT (
        SELECT client_id AS id, COLUMNS(* EXCLUDE (create_dt, update_dt))::TEXT FROM bank_clients
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE new_value
)
SELECT id AS client_id, column_name, change_kind, old_value, new_value
FROM (SELECT * FROM olds FULL JOIN news USING (id, column_name)) fields
JOIN ${dimension_changes} c ON table_name = 'CLIENTS' AND business_key = id
WHERE old_value IS DISTINCT FROM new_value
