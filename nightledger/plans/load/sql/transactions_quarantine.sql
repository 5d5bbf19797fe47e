SELECT file_name, row_no, raw_line, reason FROM ${checked_lines} WHERE reason IS NOT NULL
