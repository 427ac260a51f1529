SELECT loan_id, snapshot_dt, interest_rate AS snapshot_rate,
    coalesce(history_rate, contractual_interest_rate) AS curr_int_rate,
    if(history_rate IS NULL, 'contract', 'history') AS rate_source
FROM snapshot_loan_account JOIN daily_rate_terms USING (loan_id, snapshot_dt)
WHERE coalesce(abs(snapshot_rate - curr_int_rate) > 0.0001, snapshot_rate IS DISTINCT FROM curr_int_rate)
