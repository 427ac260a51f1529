SELECT loan_id, min(snapshot_dt) AS first_dt, max(snapshot_dt) AS last_dt, count(*) AS concession_days,
    min(history_rate) AS lowest_rate,
    sum(prin_beg_bal * (contractual_interest_rate - history_rate) / 100 / day_basis) AS interest_forgone
FROM principal_roll JOIN daily_rate_terms USING (loan_id, snapshot_dt)
WHERE snapshot_dt > accrual_start_date AND prin_beg_bal > 0 AND history_rate < contractual_interest_rate
GROUP BY loan_id
