WITH changed AS ${changed_clients}
SELECT * FROM changed
UNION ALL
SELECT * FROM dim_clients
WHERE client_id IN (SELECT client_id FROM bank_clients EXCEPT SELECT client_id FROM changed)
