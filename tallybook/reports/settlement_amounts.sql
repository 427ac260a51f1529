-- What settles each open loan on the run date.
WITH waivers AS (
    SELECT loan_id, sum(int_waived) AS waived
    FROM interest_waivers JOIN loan_day_spine USING (loan_id) WHERE snapshot_dt = interest_waived_date GROUP BY ALL
),
parts AS (
    SELECT r.loan_id, coalesce(h.curr_int_rate, contractual_interest_rate) AS rate, prin_end_bal AS principal,
        int_end_bal::DECIMAL(38, 6)::DECIMAL(28, 2) AS accrued_interest,
        coalesce(waived, 0)::DECIMAL(28, 2) AS waived_interest,
        (greatest(prin_end_bal, 0) * rate / 100 / if(year($run_date) <= 2020, 365, days_in_year)
            * ($run_date > accrual_start_date)::INT)::DECIMAL(38, 6)::DECIMAL(28, 2) AS per_diem,
        principal + accrued_interest - waived_interest + per_diem AS owed
    FROM build_daily_bal_roll r JOIN loan_account USING (loan_id) LEFT JOIN waivers USING (loan_id)
    LEFT JOIN calendar ON calendar_date = $run_date
    LEFT JOIN build_int_rate_history h ON h.loan_id = r.loan_id AND $run_date BETWEEN start_dt AND end_dt
    WHERE snapshot_dt = $run_date - 1 AND status IN ('ACTIVE', 'PAST DUE')
)
SELECT loan_id, rate AS curr_int_rate, principal, accrued_interest, waived_interest, per_diem,
    (owed * (owed > 0)::INT)::DECIMAL(28, 2) AS payoff_amt, (-owed * (owed < 0)::INT)::DECIMAL(28, 2) AS credit_amt
FROM parts
