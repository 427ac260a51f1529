-- What the run log says of a mart that stands at the run date.
SELECT $run_date AS stored_dt, count(*) AS ledger_rows, (SELECT count(*) FROM build_int_rate_history) AS rate_rows,
    (SELECT row_count FROM roll_control_totals) AS roll_rows,
    coalesce(sum(prin_pmt) FILTER (revs_flag = 0), 0)::DECIMAL(28, 2) AS prin_pmt,
    (SELECT prin_day_sum FROM roll_control_totals) AS prin_day_sum
FROM build_loan_transactions
