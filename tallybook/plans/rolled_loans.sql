-- One row per loan in the roll, with its first and last day.
SELECT loan_id, min(snapshot_dt) AS first_dt, max(snapshot_dt) AS last_dt,
    loan_closed_dt FROM loan_day_spine GROUP BY ALL
