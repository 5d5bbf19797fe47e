-- The terminal rows from the mark on.
SELECT *
FROM ${terminal_rows}
WHERE create_dt >= (SELECT mark FROM ${bank_marks} WHERE table_name = 'TERMINALS')
