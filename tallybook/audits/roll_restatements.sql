SELECT loan_id, min(snapshot_dt) AS first_dt, max(snapshot_dt) AS last_dt, count(*) AS restated_days,
    count(*) FILTER (earlier.status != later.status) AS status_days,
    max(abs(later.prin_end_bal - earlier.prin_end_bal))::DECIMAL(28, 2) AS max_prin_change
FROM {daily_positions as of 2024-06-01} earlier JOIN daily_positions later USING (loan_id, snapshot_dt)
WHERE (earlier.status, earlier.dpd, earlier.prin_end_bal) != (later.status, later.dpd, later.prin_end_bal)
GROUP BY loan_id
