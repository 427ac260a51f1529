SELECT date_trunc('month', end_dt)::DATE AS month_start, payment_frequency, count(*) AS instalments,
    count(*) FILTER (paid_in_full_flag = 1) AS paid_instalments, sum(schd_pmt_amt)::DECIMAL(28, 2) AS due_amt,
    sum(paid_amt)::DECIMAL(28, 2) AS collected_amt,
    sum(greatest(schd_pmt_amt - paid_amt, 0))::DECIMAL(28, 2) AS shortfall_amt
FROM billed_periods JOIN loan_account USING (loan_id)
GROUP BY ALL
