WITH RECURSIVE neighbours AS ${client_neighbours},
reachable(client_id, other) AS (
    SELECT client_id, client_id FROM dim_clients
    UNION
    SELECT client_id, there FROM reachable JOIN neighbours ON here = other
),
labelled AS (SELECT client_id, min(other) AS group_id FROM reachable GROUP BY client_id)
SELECT client_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(listed.passport_num) OVER (PARTITION BY group_id) AS n_blacklisted
FROM labelled
JOIN dim_clients c USING (client_id)
LEFT JOIN (SELECT DISTINCT passport_num FROM fact_blacklist) listed
    ON listed.passport_num = c.passport_num
