WITH RECURSIVE neighbours AS ${client_neighbours},
reached(client_id, hops, nearest_client) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM dim_clients SEMI JOIN fact_blacklist USING (passport_num)
    UNION ALL
    SELECT there, min(hops) + 1, min(nearest_client)
    FROM reached
    JOIN neighbours ON here = client_id
    WHERE there NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY there
)
SELECT * FROM reached
