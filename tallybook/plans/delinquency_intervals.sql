SELECT loan_id, (row_number() OVER w)::INT AS event_number, event_dt AS start_dt,
    lead(event_dt - 1, 1, DATE '9999-12-31') OVER w AS end_dt, paid_in_full_flag
FROM (
    FROM instalment_verdicts
    QUALIFY paid_in_full_flag IS DISTINCT FROM lag(paid_in_full_flag) OVER (PARTITION BY loan_id ORDER BY pmt_number)
)
WHERE paid_in_full_flag IS NOT NULL
WINDOW w AS (PARTITION BY loan_id ORDER BY event_dt)
