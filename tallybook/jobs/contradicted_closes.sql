-- The recorded closing dates that the unreversed ledger contradicts.
WITH endings AS (
    SELECT loan_id, max(loan_transaction_date) FILTER (greatest(prin_chrg_off, int_chrg_off) > 0) AS co_date,
        max(loan_transaction_date) FILTER (greatest(prin_refi, int_refi) > 0) AS refi_date
    FROM build_loan_transactions WHERE revs_flag = 0 GROUP BY ALL
),
facts AS (
    SELECT loan_id, max(snapshot_dt) FILTER (snapshot_dt = co_date OR snapshot_dt = refi_date) AS ended_dt,
        max(snapshot_dt) FILTER (
            prin_pmt != 0 OR int_pmt != 0 OR grs_disb_amt != prin_bal_adj + prin_refi + prin_chrg_off
        ) AS active_dt
    FROM daily_running_totals LEFT JOIN endings USING (loan_id)
    GROUP BY ALL
),
judged AS (
    SELECT *, CASE
        WHEN settled_dt IS NOT NULL AND total_grs_disb_amt > 0 THEN 'principal_settled'
        WHEN ended_dt IS NOT NULL THEN 'charged_off_or_refinanced'
        WHEN active_dt > loan_closed_dt THEN 'still_running'
    END AS evidence
    FROM loan_lifetime_totals JOIN loan_settlements USING (loan_id) JOIN facts USING (loan_id)
)
SELECT loan_id, loan_closed_dt AS recorded_closed_dt,
    CASE evidence
        WHEN 'principal_settled' THEN greatest(settled_dt, ended_dt, active_dt)
        WHEN 'charged_off_or_refinanced' THEN greatest(ended_dt, active_dt)
    END AS true_closed_dt,
    evidence
FROM judged
WHERE evidence IS NOT NULL AND true_closed_dt IS DISTINCT FROM loan_closed_dt
