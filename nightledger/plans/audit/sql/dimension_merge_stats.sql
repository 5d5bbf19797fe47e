SELECT table_name,
    count(*) FILTER (action <> 'insert') AS n_before,
    count(*) FILTER (is_staged) AS n_staged,
    count(*) FILTER (is_staged AND action = 'insert') AS n_inserted,
    count(*) FILTER (is_staged AND action = 'update') AS n_updated,
    count(*) FILTER (is_staged AND action = 'keep') AS n_unchanged,
    count(*) FILTER (action = 'delete') AS n_deleted,
    n_before + n_inserted - n_deleted AS n_after
FROM (SELECT unnest(['CARDS', 'ACCOUNTS', 'CLIENTS']) AS table_name) names
LEFT JOIN ${merge_preview} p USING (table_name)
GROUP BY table_name
