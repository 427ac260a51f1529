SELECT loan_id, timezone('America/Chicago', createddate)::DATE AS interest_waived_date, new_amount AS int_waived
FROM typed_history
WHERE field = 'loan__Interest_Waived__c'
