SELECT history_id, 'oldvalue' AS value_column, loan_id, field, oldvalue AS raw_value, 'number' AS expected
FROM typed_history
WHERE field = 'loan__Interest_Rate__c' AND oldvalue IS NOT NULL AND old_number IS NULL
UNION
SELECT history_id, 'newvalue', loan_id, field, newvalue, 'number'
FROM typed_history
WHERE field IN ('loan__Interest_Rate__c', 'loan__Charged_Off_Principal__c', 'loan__Charged_Off_Interest__c',
    'loan__Interest_Waived__c')
    AND newvalue IS NOT NULL AND new_number IS NULL
UNION
SELECT history_id, 'newvalue', loan_id, field, newvalue, 'date'
FROM typed_history
WHERE field = 'loan__Charged_Off_Date__c' AND newvalue IS NOT NULL AND new_date IS NULL
