"""Declared schemas of the tables replicated from the servicing system."""

SOURCE_SCHEMAS = {
    "account_history": """
        history_id BIGINT, loan_id STRING, field STRING, oldvalue STRING, newvalue STRING, createddate TIMESTAMP
    """,
    "payment_transaction": """
        payment_id BIGINT, loan_id STRING, transaction_date DATE, principal DECIMAL(18,2), interest DECIMAL(18,2),
        reversed BOOLEAN, recovery BOOLEAN, refinance_ref STRING, cheque_number STRING,
        createddate TIMESTAMP, modified_ts TIMESTAMP
    """,
    "other_transaction": """
        txn_id BIGINT, loan_id STRING, txn_date DATE, txn_type STRING, txn_amt DECIMAL(18,2),
        charged_off_principal DECIMAL(18,2), charged_off_interest DECIMAL(18,2), total_interest_due DECIMAL(18,2),
        reversed BOOLEAN, createddate TIMESTAMP, modified_ts TIMESTAMP
    """,
    "disbursal_transaction": """
        disbursal_id BIGINT, loan_id STRING, disbursal_date DATE, disbursed_amt DECIMAL(18,2),
        financed_amt DECIMAL(18,2), cleared BOOLEAN, reversed BOOLEAN, createddate TIMESTAMP
    """,
    "repayment_schedule": """
        schedule_id BIGINT, loan_id STRING, due_date DATE, total_installment DECIMAL(18,2), createddate TIMESTAMP
    """,
    "amortization_schedule": "amortization_id BIGINT, app_id STRING, due_date DATE, isdeleted BOOLEAN",
    "snapshot_loan_account": """
        loan_id STRING, snapshot_dt DATE, maturity_date_current DATE, closed_date DATE, interest_rate DOUBLE
    """,
    "loan_account": """
        loan_id STRING, loan_name STRING, app_id STRING, app_name STRING, bank_partner_name STRING,
        branch_id STRING, product_id STRING, contract_type STRING, legal_entity STRING, originating_state STRING,
        delinquency_status STRING, interest_type STRING, int_calc_type STRING, int_calc_procedure STRING,
        time_counting_method STRING, payment_frequency STRING, application_date DATE, approval_date DATE,
        accrual_start_date DATE, created_date DATE, purchase_date DATE, loan_amount DECIMAL(18,2),
        contractual_interest_rate DOUBLE, retention_percentage DOUBLE
    """,
    "loan_application": """
        app_id STRING, contact_id STRING, source_type STRING, advertising_method STRING, type_formula STRING,
        app_status STRING, total_score DOUBLE, bcs_score DOUBLE
    """,
    "contact": "contact_id STRING, customer_id STRING, ambassador_id STRING",
    "loan_lookup": "lookup_id STRING, lookup_kind STRING, lookup_name STRING, originating_bank STRING",
    "calendar": "calendar_date DATE, calendar_year INT, days_in_year INT",
}

# Ledger tables with at-least-once delivery, which may contain exact duplicate rows.
AT_LEAST_ONCE_TABLES = (
    "account_history",
    "payment_transaction",
    "other_transaction",
    "disbursal_transaction",
)
