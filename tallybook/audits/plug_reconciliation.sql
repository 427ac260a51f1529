WITH events AS (
    SELECT p.loan_id, event_type, event_dt, if(event_type = 'REFINANCE', prin_refi, prin_chrg_off) AS prin_computed,
        prin_booked,
        (prin_computed - prin_booked)::DECIMAL(28, 2) AS prin_diff,
        if(event_type = 'REFINANCE', int_refi, int_chrg_off) AS int_computed, int_booked,
        int_computed - int_booked AS int_diff
    FROM end_of_life_plugs p JOIN build_daily_bal_roll r ON r.loan_id = p.loan_id AND snapshot_dt = event_dt
    WHERE event_type != 'PAYOFF'
)
FROM events WHERE prin_diff != 0 OR coalesce(abs(int_diff) > 0.025, true)
