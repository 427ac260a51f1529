SELECT loan_id, loan_name[:12] AS loan_name, customer_id[:12] AS customer_id, ambassador_id[:12] AS ambassador_id,
    app_id, app_name[:14] AS app_name, approval_date AS approval_dt, application_date AS app_dt,
    accrual_start_date AS loan_start_dt, loan_amount AS orig_loan_amt, bank_partner_name[:25] AS bank_partner_name,
    coalesce(legal_entity, branch_name)[:25] AS legal_entity, originating_state[:2] AS state,
    contract_type[:9] AS loan_type, loan_type_sub, originating_bank, bs_type, purchase_date,
    delinquency_status[:11] AS pmt_status, interest_type[:5] AS rate_type, contractual_interest_rate AS int_rate_orig,
    int_calc_type[:15] AS int_calc_type, int_calc_procedure[:30] AS int_calc_procedure,
    time_counting_method[:15] AS day_year_type, payment_frequency[:15] AS pmt_freq, retention_percentage,
    app_credit_score, app_risk_segment
FROM loan_profiles
SEMI JOIN loans_in_scope USING (loan_id)
JOIN loan_segments USING (loan_id)
JOIN loan_risk_bands USING (loan_id)
LEFT JOIN contact USING (contact_id)
