SELECT loan_id,
    CASE
        WHEN contract_type = 'Refinance' OR advertising_method IS NULL OR type_formula = 'Refinance' THEN 'UPLOAN'
        WHEN type_formula = 'Reloan' THEN 'RELOAN'
        ELSE if(channel = 'Refinance' OR type_formula != 'New', 'UPLOAN', 'NEW')
    END AS loan_type_sub,
    if(originating_bank = 'Quillmere Bank' AND originating_state != 'NE' AND created_date >= DATE '2022-04-19', 'TRS',
        'NON-TRS')
        AS bs_type
FROM loan_profiles
