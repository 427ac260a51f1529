SELECT loan_id, bs_type, app_risk_segment,
    (row_number() OVER (PARTITION BY bs_type, app_risk_segment ORDER BY sha256('audit-2024:' || loan_id)))::INT
        AS draw_number,
    count(*) OVER stratum AS stratum_size, ceil(count(*) OVER stratum / 50)::BIGINT AS sample_size
FROM build_loan_dimension
WINDOW stratum AS (PARTITION BY bs_type, app_risk_segment)
QUALIFY draw_number <= sample_size
