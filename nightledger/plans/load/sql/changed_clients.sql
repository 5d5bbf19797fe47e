-- The staged source rows that insert or overwrite a client.
SELECT *
FROM bank_clients
WHERE client_id IN (SELECT business_key FROM ${source_increment} WHERE table_name = 'CLIENTS')
    AND client_id IN ${differing_clients}
