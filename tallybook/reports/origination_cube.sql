SELECT grouping(start_year, loan_type_sub, bs_type, originating_bank)::INT AS total_level,
    start_year, loan_type_sub, bs_type, originating_bank, count(*) AS loan_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS orig_loan_amt,
    sum(int_rate_orig * amount) FILTER (amount > 0) / sum(amount) FILTER (amount > 0 AND int_rate_orig IS NOT NULL)
        AS avg_rate
FROM (SELECT *, year(loan_start_dt)::INT AS start_year, orig_loan_amt AS amount FROM build_loan_dimension)
GROUP BY CUBE (start_year, loan_type_sub, bs_type, originating_bank)
HAVING count(*) > 0
