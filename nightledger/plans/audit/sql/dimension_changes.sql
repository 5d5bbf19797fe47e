SELECT table_name, business_key, action AS change_kind, change_dt
FROM ${merge_preview}
WHERE action = 'delete' OR (is_staged AND action <> 'keep')
