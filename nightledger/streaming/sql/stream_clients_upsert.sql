WITH applied AS (
    SELECT s.*
    FROM bank_clients s
    LEFT JOIN dim_clients d ON d.client_id = s.client_id
    WHERE s.client_id IN ${differing_clients}
        AND (coalesce(s.update_dt, s.create_dt) < coalesce(d.update_dt, d.create_dt)) IS NOT TRUE
)
SELECT * FROM applied
UNION ALL
SELECT * FROM dim_clients ANTI JOIN applied USING (client_id)
