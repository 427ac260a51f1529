SELECT loan_id, pmt_number, CASE WHEN paid IS NOT NULL THEN 1 WHEN missed IS NOT NULL THEN 0 END AS paid_in_full_flag,
    coalesce(paid, missed) AS event_dt
FROM (
    SELECT loan_id, pmt_number,
        min(snapshot_dt) FILTER (paid_in_full_flag = 1 AND cumm_tot_pmt > 0) AS paid,
        max(snapshot_dt) FILTER (paid_in_full_flag = 0 AND cumm_schd_pmt_amt > 0) AS missed
    FROM billing_periods LEFT JOIN period_payment_progress USING (loan_id, pmt_number)
    GROUP BY ALL
)
