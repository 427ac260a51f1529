SELECT date_trunc('month', snapshot_dt)::DATE AS month_start, loan_type_sub, channel, count(*) AS loan_count,
    sum(frst_pmt_miss_flag)::BIGINT AS missed_count, avg(frst_pmt_miss_flag) AS miss_rate
FROM daily_loan_status JOIN loan_first_dates USING (loan_id) JOIN loan_segments USING (loan_id)
JOIN loan_profiles USING (loan_id)
WHERE snapshot_dt = first_due_dt
GROUP BY ALL
