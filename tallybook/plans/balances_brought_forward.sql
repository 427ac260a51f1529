WITH settled AS (
    SELECT loan_id, max(due_date) AS snapshot_dt FROM repayment_schedule
    WHERE due_date <= (SELECT max(snapshot_dt) FROM loan_day_spine) GROUP BY ALL
)
SELECT loan_id, snapshot_dt AS settled_dt, status, dpd, prin_end_bal, cumm_int_charged
FROM settled JOIN build_daily_bal_roll USING (loan_id, snapshot_dt) JOIN interest_accrual USING (loan_id, snapshot_dt)
ANTI JOIN end_of_life_plugs USING (loan_id)
