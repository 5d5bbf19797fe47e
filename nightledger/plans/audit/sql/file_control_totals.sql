SELECT f.file_name, count(l.row_no) AS n_lines, count(trans_id) AS n_accepted,
    count(reason) AS n_rejected, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS amt_total,
    min(trans_date) AS first_dt, max(trans_date) AS last_dt,
    CASE WHEN f.file_date IS NOT NULL THEN count(*) FILTER (trans_date < f.file_date) END AS n_late,
    count(*) FILTER (trans_id IN (SELECT trans_id FROM fact_transactions)) AS n_known
FROM ${delivered_files} f
LEFT JOIN ${checked_lines} l ON l.file_name = f.file_name
LEFT JOIN ${accepted_lines} a ON a.file_name = l.file_name AND a.row_no = l.row_no
WHERE feed = 'transactions'
GROUP BY f.file_name, f.file_date
