-- Ordered pairs of clients with the same passport or phone.
SELECT a.client_id AS here, b.client_id AS there
FROM dim_clients a JOIN dim_clients b USING (passport_num)
UNION
SELECT a.client_id, b.client_id
FROM dim_clients a JOIN dim_clients b USING (phone)
