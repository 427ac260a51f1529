WITH days AS (
    SELECT s.loan_id, snapshot_dt, loan_closed_dt, co_date AS charge_off_date, refi_date, first_due_dt, event_number,
        coalesce(
            if(co_date <= snapshot_dt, 'WRITTEN OFF', NULL), if(refi_date <= snapshot_dt, 'REFINANCED', NULL),
            if(loan_closed_dt <= snapshot_dt, 'PAID OFF', NULL), if(event_number IS NULL, 'ACTIVE', 'PAST DUE')
        ) AS status
    FROM loan_day_spine s
    JOIN loan_first_dates USING (loan_id)
    LEFT JOIN last_event_dates USING (loan_id)
    LEFT JOIN (FROM delinquency_intervals WHERE paid_in_full_flag = 0) behind
        ON behind.loan_id = s.loan_id AND snapshot_dt BETWEEN start_dt AND end_dt
)
SELECT * EXCLUDE (first_due_dt, event_number),
    if(status IN ('ACTIVE', 'PAST DUE'), count(*) OVER (PARTITION BY loan_id ORDER BY snapshot_dt), 0)::INT
        AS days_on_book,
    if(status = 'PAST DUE', count(*) OVER (PARTITION BY loan_id, event_number ORDER BY snapshot_dt), 0)::INT AS dpd,
    if(status = 'PAST DUE' AND snapshot_dt = first_due_dt, 1, 0) AS frst_pmt_miss_flag
FROM days
