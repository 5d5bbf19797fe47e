WITH winners AS (
    SELECT * EXCLUDE (file_name, file_date, row_no, arrived_at)
    FROM ${accepted_lines}
    QUALIFY row_number() OVER (
        PARTITION BY trans_id ORDER BY arrived_at DESC, file_name DESC, row_no DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM fact_transactions WHERE trans_id NOT IN (SELECT trans_id FROM winners)
