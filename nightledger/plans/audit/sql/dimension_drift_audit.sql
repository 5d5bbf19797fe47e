SELECT table_name, business_key, if(action = 'insert', 'missing', 'stale') AS problem, change_dt
FROM ${merge_preview}
WHERE NOT is_staged AND action IN ('insert', 'update')
