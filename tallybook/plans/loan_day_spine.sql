SELECT loan_id, calendar_date AS snapshot_dt, accrual_start_date AS loan_start_dt, closed_date AS loan_closed_dt,
    (calendar_date > accrual_start_date)::INT AS loan_ammort_flag,
    coalesce(calendar_date <= closed_date, true)::INT AS loan_active_flag
FROM loans_in_scope
JOIN (SELECT loan_id, min(loan_transaction_date) AS funded FROM cleared_disbursals GROUP BY ALL) USING (loan_id)
LEFT JOIN latest_account_snapshot USING (loan_id)
JOIN calendar ON calendar_date BETWEEN funded AND $run_date - 1
