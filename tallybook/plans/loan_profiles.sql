-- Every loan beside its application and the names behind its lookups.
SELECT l.*, a.* EXCLUDE (app_id),
    (SELECT originating_bank FROM loan_lookup WHERE lookup_id = l.product_id) AS originating_bank,
    (SELECT lookup_name FROM loan_lookup WHERE lookup_id = l.branch_id) AS branch_name,
    (SELECT lookup_name FROM loan_lookup WHERE lookup_id = a.advertising_method) AS channel
FROM loan_account l LEFT JOIN loan_application a USING (app_id)
