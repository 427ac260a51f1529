WITH days AS (
    SELECT loan_id, system_dt AS chng_dt,
        list(prev_int_rate ORDER BY trans_number) AS olds, list(curr_int_rate ORDER BY trans_number) AS news
    FROM rate_change_log GROUP BY ALL
)
SELECT loan_id, chng_dt, olds[1] AS prev_int_rate, coalesce(news[2], news[1]) AS curr_int_rate,
    (row_number() OVER (PARTITION BY loan_id ORDER BY chng_dt))::INT AS trans_number
FROM days
WHERE olds[1] IS DISTINCT FROM news[2]
