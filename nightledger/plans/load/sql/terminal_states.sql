-- Every terminal on every snapshot date, with its attributes as a list, or null if it is absent.
WITH delivered AS ${terminal_rows},
counted AS (
    SELECT file_date, terminal_id, [terminal_type, terminal_city, terminal_address] AS state
    FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id, file_date ORDER BY file_name DESC, row_no DESC
    ) = 1
)
SELECT file_date, terminal_id, state,
    lag(file_date) OVER life AS previous_date, lag(state) OVER life AS previous_state
FROM (
    SELECT DISTINCT terminal_id,
        unnest((SELECT list(DISTINCT file_date) FROM delivered)) AS file_date
    FROM delivered
    WHERE terminal_id IS NOT NULL
) grid
LEFT JOIN counted USING (file_date, terminal_id)
WINDOW life AS (PARTITION BY terminal_id ORDER BY file_date)
