WITH days AS (
    SELECT loan_id, field, utc_day AS start_dt, last(newvalue ORDER BY createddate, history_id) AS field_value
    FROM typed_history GROUP BY ALL
),
runs AS (
    FROM days WINDOW w AS (PARTITION BY loan_id, field ORDER BY start_dt)
    QUALIFY row_number() OVER w = 1 OR field_value IS DISTINCT FROM lag(field_value) OVER w
)
SELECT loan_id, field, start_dt,
    coalesce(lead(start_dt) OVER (PARTITION BY loan_id, field ORDER BY start_dt) - 1, DATE '9999-12-31') AS end_dt,
    field_value
FROM runs
