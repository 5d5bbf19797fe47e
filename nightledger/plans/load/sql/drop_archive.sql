SELECT file_name,
    CASE WHEN loadable THEN if(arrived_at <= TIMESTAMP '2024-03-01 00:13:00', 1, 2) END AS sweep,
    if(loadable, 'archive/' || file_name || '.backup', file_name) AS location,
    n_rows
FROM ${delivered_files}
