SELECT loan_id, event_type, event_dt, prin_booked, int_booked,
    (prin_booked + booked_balance)::DECIMAL(28, 2) AS prin_plug,
    (int_booked - (total_int_pmt + total_int_refi + total_int_chrg_off + total_int_reschd_adj))::DECIMAL(28, 2)
        AS int_step
FROM loan_lifetime_totals JOIN last_event_dates USING (loan_id),
LATERAL (VALUES
    ('CHARGE OFF', co_date, total_prin_chrg_off, total_int_chrg_off, true),
    ('REFINANCE', refi_date, total_prin_refi, total_int_refi, true),
    ('PAYOFF', max_pmt_date, total_prin_pmt, total_int_pmt,
        loan_closed_dt IS NOT NULL AND (co_date - refi_date) IS NULL)
) events(event_type, event_dt, prin_booked, int_booked, applies)
WHERE applies AND event_dt IS NOT NULL
