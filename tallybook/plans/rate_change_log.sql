SELECT loan_id,
    (row_number() OVER (PARTITION BY loan_id ORDER BY createddate, history_id))::INT AS trans_number,
    utc_day AS system_dt, coalesce(old_number, 0) AS prev_int_rate, coalesce(new_number, 0) AS curr_int_rate
FROM typed_history
WHERE field = 'loan__Interest_Rate__c'
