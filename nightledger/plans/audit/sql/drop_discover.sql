SELECT file_name, feed, file_date, n_rows, loadable,
    CASE WHEN loadable THEN row_number() OVER (
        PARTITION BY feed, loadable ORDER BY file_date NULLS LAST, file_name
    ) END::INTEGER AS load_order
FROM ${delivered_files}
