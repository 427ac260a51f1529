SELECT loan_id, field, newvalue AS field_value, createddate AS changed_at, history_id,
    min(createddate) OVER (PARTITION BY loan_id, field) AS first_changed_at
FROM account_history
QUALIFY row_number() OVER (PARTITION BY loan_id, field ORDER BY createddate DESC, history_id DESC) = 1
