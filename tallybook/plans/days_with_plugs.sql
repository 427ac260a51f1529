-- Every loan-day with its flags, yesterday's booked payments to date, and the loan's three possible plugs.
SELECT d.*, loan_active_flag, loan_ammort_flag, written_off, refinanced, paid_off,
    yesterday.cumm_prin_pmt AS prin_paid_before, yesterday.cumm_int_pmt AS int_paid_before
FROM daily_running_totals d
JOIN loan_day_spine USING (loan_id, snapshot_dt)
LEFT JOIN (
    SELECT loan_id, any_value(p) FILTER (event_type = 'CHARGE OFF') AS written_off,
        any_value(p) FILTER (event_type = 'REFINANCE') AS refinanced,
        any_value(p) FILTER (event_type = 'PAYOFF') AS paid_off
    FROM end_of_life_plugs p GROUP BY loan_id
) USING (loan_id)
LEFT JOIN daily_running_totals yesterday ON yesterday.loan_id = d.loan_id AND yesterday.snapshot_dt = d.snapshot_dt - 1
