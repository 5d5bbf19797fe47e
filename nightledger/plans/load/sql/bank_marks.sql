-- Where each table's next load starts.
SELECT table_name, coalesce(last_update_dt, TIMESTAMP '1900-01-01') AS mark
FROM load_marks
WHERE table_db = 'BANK'
