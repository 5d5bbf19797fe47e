SELECT table_name, business_key, change_dt
FROM ${source_keys} k
JOIN ${bank_marks} m USING (table_name)
WHERE change_dt >= mark
