WITH differing AS ${differing_clients}
SELECT *, if(client_id IN (SELECT client_id FROM dim_clients), 'update', 'insert') AS action
FROM bank_clients
SEMI JOIN differing USING (client_id)
UNION ALL
SELECT *, 'keep' FROM dim_clients
WHERE client_id IN (SELECT client_id FROM bank_clients EXCEPT SELECT client_id FROM differing)
