"""Descriptive attributes of the loan dimension: customer, product, segment and risk band.

Each ``with_`` step adds columns to rows of ``loan_account``, so a job joins only the tables it needs.
"""

from datetime import date

from pyspark.sql import DataFrame

from tallybook.functions.dates import date_literal
from tallybook.functions.frames import derive, case_when, project, summarize
from tallybook.functions.text import quoted
from tallybook.operators.skew import prepare_for_skew_join

HORIZON_MONTHS = 60
VOID_STATUS = "CANCELED"

# Partner bank loans created on or after this date are classified as TRS, except in one state.
TRS_START = date(2022, 4, 19)
TRS_EXCLUDED_STATE = "NE"

# Each band is (risk segment, minimum credit score, extra condition); the first match wins.
OWN_BANK = "Core"
LOW_SOURCE_BANDS = (
    (1, 521, "true"),
    (2, 472, "true"),
    (3, 416, "true"),
    (4, 377, "true"),
    (5, 360, "true"),
    (6, 345, f"originating_bank = '{OWN_BANK}'"),
    (6, 350, f"originating_bank != '{OWN_BANK}'"),
    (7, 330, "true"),
)
OTHER_SOURCE_BANDS = (
    (1, 472, "true"),
    (2, 397, "true"),
    (3, 351, "true"),
    (4, 250, "source_type = 'Reloan'"),
)
APPROVED_REFINANCE_SEGMENT = 4
UNBANDED_SEGMENT = 999

# The dimension's columns in output order; strings are truncated to the published column width.
DIMENSION_COLUMNS = {
    "loan_id": "loan_id",
    "loan_name": "left(loan_name, 12)",
    "customer_id": "left(customer_id, 12)",
    "ambassador_id": "left(ambassador_id, 12)",
    "app_id": "app_id",
    "app_name": "left(app_name, 14)",
    "approval_dt": "approval_date",
    "app_dt": "application_date",
    "loan_start_dt": "accrual_start_date",
    "orig_loan_amt": "loan_amount",
    "bank_partner_name": "left(bank_partner_name, 25)",
    "legal_entity": "left(legal_entity, 25)",
    "state": "left(originating_state, 2)",
    "loan_type": "left(contract_type, 9)",
    "loan_type_sub": "loan_type_sub",
    "originating_bank": "originating_bank",
    "bs_type": "bs_type",
    "purchase_date": "purchase_date",
    "pmt_status": "left(delinquency_status, 11)",
    "rate_type": "left(interest_type, 5)",
    "int_rate_orig": "contractual_interest_rate",
    "int_calc_type": "left(int_calc_type, 15)",
    "int_calc_procedure": "left(int_calc_procedure, 30)",
    "day_year_type": "left(time_counting_method, 15)",
    "pmt_freq": "left(payment_frequency, 15)",
    "retention_percentage": "retention_percentage",
    "app_credit_score": "app_credit_score",
    "app_risk_segment": "app_risk_segment",
}


def filter_in_scope_loans(accounts: DataFrame, run_date: date) -> DataFrame:
    """Keep the non-void loans that started accruing at most five years before ``run_date``."""
    cutoff_date = f"add_months({date_literal(run_date)}, -{HORIZON_MONTHS})"
    return accounts.where(
        f"delinquency_status != '{VOID_STATUS}' AND accrual_start_date >= {cutoff_date}"
    )


def published(loans: DataFrame, *columns: str) -> DataFrame:
    """Select the given dimension columns (all by default) in their published format."""
    return project(
        loans,
        **{name: DIMENSION_COLUMNS[name] for name in columns or DIMENSION_COLUMNS},
    )


def with_application(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Add the application columns and ``app_credit_score``, which falls back to ``bcs_score`` if unscored."""
    scored = derive(
        applications, app_credit_score="if(total_score > 0, total_score, bcs_score)"
    )
    return loans.join(scored, "app_id", "left")


def with_customer(loans: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``customer_id`` and ``ambassador_id``. Requires `with_application`."""
    return loans.join(contacts, "contact_id", "left")


def with_maturity(loans: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``loan_maturity_date_orig``, the latest due date among the plans offered for the application."""
    maturity_dates = summarize(
        offers.where("isdeleted = false"),
        ["app_id"],
        loan_maturity_date_orig="max(due_date)",
    )
    return loans.join(prepare_for_skew_join(maturity_dates), "app_id", "left")


def with_bank(loans: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the product's ``originating_bank``."""
    return loans.join(
        project(lookup, "originating_bank", product_id="lookup_id"),
        "product_id",
        "left",
    )


def with_legal_entity(loans: DataFrame, lookup: DataFrame) -> DataFrame:
    """Fill a null ``legal_entity`` with the name of the loan's branch."""
    branches = project(lookup, branch_id="lookup_id", branch_name="lookup_name")
    return derive(
        loans.join(branches, "branch_id", "left"),
        legal_entity="coalesce(legal_entity, branch_name)",
    )


def with_subtype(loans: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the advertising ``channel`` and ``loan_type_sub``: new, reloan or uploan. Requires `with_application`."""
    channels = project(lookup, advertising_method="lookup_id", channel="lookup_name")
    rules = [
        (
            "'Refinance' IN (contract_type, type_formula) OR advertising_method IS NULL",
            "'UPLOAN'",
        ),
        ("type_formula = 'Reloan'", "'RELOAN'"),
        ("channel = 'Refinance' OR type_formula != 'New'", "'UPLOAN'"),
    ]
    return derive(
        loans.join(channels, "advertising_method", "left"),
        loan_type_sub=case_when(rules, "'NEW'"),
    )


def with_balance_sheet_type(loans: DataFrame, partner_bank: str) -> DataFrame:
    """Add ``bs_type``. Requires `with_bank`."""
    is_trs = (
        f"originating_bank = {quoted(partner_bank)} AND originating_state != '{TRS_EXCLUDED_STATE}'"
        f" AND created_date >= {date_literal(TRS_START)}"
    )
    return derive(loans, bs_type=f"if({is_trs}, 'TRS', 'NON-TRS')")


def with_risk_segment(loans: DataFrame) -> DataFrame:
    """Add ``app_risk_segment``. Requires `with_application` and `with_bank`."""
    rules = [
        (f"{source} AND app_credit_score >= {min_score} AND {condition}", segment)
        for source, bands in (
            ("source_type = 'Low'", LOW_SOURCE_BANDS),
            ("source_type != 'Low'", OTHER_SOURCE_BANDS),
        )
        for segment, min_score, condition in bands
    ]
    rules.append(
        (
            "source_type = 'Refinance' AND app_status = 'LOAN APPROVED'",
            APPROVED_REFINANCE_SEGMENT,
        )
    )
    return derive(loans, app_risk_segment=case_when(rules, UNBANDED_SEGMENT))
