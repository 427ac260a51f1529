-- A loan gets the best segment whose least score it reaches and whose condition it meets.
WITH bands (is_low, least_score, own_bank, only_source, segment) AS (
    VALUES
        (true, 521, NULL, NULL, 1), (true, 472, NULL, NULL, 2), (true, 416, NULL, NULL, 3), (true, 377, NULL, NULL, 4),
        (true, 360, NULL, NULL, 5), (true, 350, false, NULL, 6), (true, 345, true, NULL, 6), (true, 330, NULL, NULL, 7),
        (false, 472, NULL, NULL, 1), (false, 397, NULL, NULL, 2), (false, 351, NULL, NULL, 3),
        (false, 250, NULL, 'Reloan', 4)
),
scored AS (SELECT *, if(total_score > 0, total_score, bcs_score) AS app_credit_score FROM loan_profiles)
SELECT loan_id, app_credit_score,
    coalesce(min(segment), min(if(source_type = 'Refinance' AND app_status = 'LOAN APPROVED', 4, 999)))::INT
        AS app_risk_segment
FROM scored LEFT JOIN bands ON is_low = (source_type = 'Low') AND app_credit_score >= least_score
    AND (own_bank IS NULL OR own_bank = (originating_bank = 'Core'))
    AND (only_source IS NULL OR only_source = source_type)
GROUP BY loan_id, app_credit_score
