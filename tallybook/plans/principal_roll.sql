WITH plugged AS (
    SELECT loan_id, snapshot_dt, loan_active_flag, grs_disb_amt,
        if(snapshot_dt = paid_off.event_dt, paid_off.prin_plug - prin_paid_before, prin_pmt) AS prin_pmt,
        prin_bal_adj,
        if(snapshot_dt = refinanced.event_dt, refinanced.prin_plug, 0) AS prin_refi,
        if(snapshot_dt = written_off.event_dt, written_off.prin_plug, 0) AS prin_chrg_off,
        cumm_grs_disb_amt - cumm_prin_bal_adj
            - if(snapshot_dt >= paid_off.event_dt, paid_off.prin_plug, cumm_prin_pmt)
            - if(snapshot_dt >= refinanced.event_dt, refinanced.prin_plug, cumm_prin_refi)
            - if(snapshot_dt >= written_off.event_dt, written_off.prin_plug, cumm_prin_chrg_off) AS prin_end_bal
    FROM days_with_plugs
)
SELECT loan_id, snapshot_dt, (COLUMNS('^(prin|grs)_') * loan_active_flag)::DECIMAL(28, 2)
FROM (SELECT prin_end_bal - grs_disb_amt + (prin_pmt + prin_bal_adj + prin_refi + prin_chrg_off) AS prin_beg_bal,
    * FROM plugged)
