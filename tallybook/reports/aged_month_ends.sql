-- Each loan's aging bucket and principal on the last day of every month.
SELECT loan_id, snapshot_dt AS month_end, status, prin_end_bal AS balance,
    if(status = 'PAST DUE', ['1-30', '31-60', '61-90', '91+'][least((dpd + 29) // 30, 4)], status) AS aging_bucket
FROM daily_positions
WHERE snapshot_dt = last_day(snapshot_dt)
