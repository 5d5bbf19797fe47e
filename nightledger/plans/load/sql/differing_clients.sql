-- The source's clients that the dimension lacks or holds with other attributes.
SELECT client_id
FROM (
    SELECT * EXCLUDE (create_dt, update_dt) FROM bank_clients
    EXCEPT
    SELECT * EXCLUDE (create_dt, update_dt) FROM dim_clients
)
