SELECT loan_id, snapshot_dt, coalesce(history_rate, contractual_interest_rate) AS curr_int_rate,
    curr_int_rate / day_basis / 100 AS curr_daily_int_rate,
    if(year(snapshot_dt) <= 2020, '365', '365/366') AS int_rate_daily_metric
FROM daily_rate_terms
