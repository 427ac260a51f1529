SELECT *, sum(int_charged) OVER (PARTITION BY loan_id ORDER BY snapshot_dt) AS cumm_int_charged
FROM (
    SELECT loan_id, snapshot_dt,
        prin_beg_bal::DOUBLE * curr_daily_int_rate * least(loan_ammort_flag, loan_active_flag) AS int_charged
    FROM loan_day_spine JOIN principal_roll USING (loan_id, snapshot_dt) JOIN daily_rates USING (loan_id, snapshot_dt)
)
