SELECT *, avg(prin_end_bal) OVER (ORDER BY snapshot_dt RANGE INTERVAL 29 DAYS PRECEDING) AS prin_avg_30d
FROM (
    SELECT snapshot_dt, count(*) FILTER (status IN ('ACTIVE', 'PAST DUE')) AS open_loans,
        count(*) FILTER (status = 'PAST DUE') AS past_due_loans,
        coalesce(sum(COLUMNS('^(grs_disb_amt|prin_pmt|prin_chrg_off|prin_end_bal)$')), 0)::DECIMAL(28, 2),
        coalesce(sum(int_charged), 0) AS int_charged
    FROM build_daily_bal_roll GROUP BY snapshot_dt
)
