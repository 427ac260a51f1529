-- Every loan-day with both candidate rates and the number of days that its year counts as.
SELECT s.loan_id, snapshot_dt, accrual_start_date, contractual_interest_rate, h.curr_int_rate AS history_rate,
    if(year(snapshot_dt) <= 2020, 365, days_in_year) AS day_basis
FROM loan_day_spine s
JOIN loan_account USING (loan_id)
JOIN calendar ON calendar_date = snapshot_dt
LEFT JOIN build_int_rate_history h ON h.loan_id = s.loan_id AND snapshot_dt BETWEEN start_dt AND end_dt
