WITH days AS (
    SELECT *,
        last(cumm_int_charged) OVER life AS accrued,
        if(written_off.int_step != 0, written_off.event_dt, NULL) AS written_off_dt,
        if(refinanced.int_step != 0, refinanced.event_dt, NULL) AS refinanced_dt,
        if(paid_off.int_step != 0 AND last(greatest(cumm_int_refi, cumm_int_chrg_off)) OVER life <= 0,
            paid_off.event_dt, NULL)
            AS paid_off_dt
    FROM days_with_plugs JOIN interest_accrual USING (loan_id, snapshot_dt)
    WINDOW life AS (PARTITION BY loan_id ORDER BY snapshot_dt ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT loan_id, snapshot_dt,
    if(snapshot_dt = paid_off_dt, cumm_int_charged - int_paid_before + paid_off.int_step, int_pmt) AS int_pmt,
    if(snapshot_dt = refinanced_dt, accrued + refinanced.int_step, 0) AS int_refi,
    if(snapshot_dt = written_off_dt, accrued + written_off.int_step, 0) AS int_chrg_off,
    if(snapshot_dt >= paid_off_dt, accrued + paid_off.int_step, cumm_int_pmt) AS cumm_int_pmt,
    if(snapshot_dt >= refinanced_dt, accrued + refinanced.int_step, 0) AS cumm_int_refi,
    if(snapshot_dt >= written_off_dt, accrued + written_off.int_step, 0) AS cumm_int_chrg_off
FROM days
