SELECT count(*) AS row_count, count(DISTINCT loan_id) AS loan_count, min(snapshot_dt) AS first_dt,
    max(snapshot_dt) AS last_dt, coalesce(sum(prin_end_bal), 0)::DECIMAL(28, 2) AS prin_day_sum
FROM principal_roll
