SELECT loan_id, start_dt,
    coalesce(lead(start_dt) OVER (PARTITION BY loan_id ORDER BY start_dt NULLS LAST, chng_dt) - 1, DATE '9999-12-31')
        AS end_dt,
    curr_int_rate
FROM (SELECT *, chng_dt_adj AS start_dt FROM permanent_rate_changes UNION ALL BY NAME FROM remaining_rate_changes)
