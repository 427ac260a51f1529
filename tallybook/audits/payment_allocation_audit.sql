-- Days are taken together up to the next on which money moves. The floor at 0 can bite between them only at a
-- negative rate, and then leaves the largest sum of the last days' rates.
WITH RECURSIVE days AS (
    SELECT loan_id, snapshot_dt, coalesce(curr_daily_int_rate, 0) * loan_ammort_flag AS rate,
        grs_disb_amt - prin_bal_adj - prin_chrg_off AS lent, int_reschd_adj + int_chrg_off AS forgiven,
        int_pmt + int_refi AS booked, booked + prin_pmt + prin_refi AS cash,
        1 + count(*) FILTER (lent != 0 OR forgiven != 0 OR booked != 0 OR cash != 0)
            OVER (PARTITION BY loan_id ORDER BY snapshot_dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS step
    FROM daily_running_totals
    JOIN daily_rates USING (loan_id, snapshot_dt) JOIN loan_day_spine USING (loan_id, snapshot_dt)
),
steps AS MATERIALIZED (
    SELECT loan_id, step, max(snapshot_dt) AS snapshot_dt, sum(COLUMNS('^(rate|lent|forgiven|booked|cash)$')),
        max(rest) AS best_rest
    FROM (SELECT *, sum(rate) OVER (PARTITION BY loan_id, step ORDER BY snapshot_dt DESC) AS rest FROM days)
    GROUP BY ALL
),
replay(loan_id, step, due, expected, interest, principal) AS (
    SELECT DISTINCT loan_id, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM steps
    UNION ALL
    SELECT loan_id, steps.step,
        greatest(
            greatest(interest + greatest(principal, 0) * rate, greatest(principal, 0) * best_rest, 0) - forgiven, 0
        ) AS owed,
        if(cash > 0, least(owed, cash), booked) AS taken, greatest(owed - taken, 0), principal + lent - cash + taken
    FROM replay JOIN steps USING (loan_id) WHERE steps.step = replay.step + 1
)
SELECT loan_id, snapshot_dt, cash::DECIMAL(28, 2) AS cash_amt, booked::DECIMAL(28, 2) AS int_booked,
    expected AS int_expected, booked - expected AS int_diff, principal AS prin_after
FROM replay JOIN steps USING (loan_id, step) WHERE cash > 0
