"""Extract typed facts from the account change log, which has one string-valued row per field edit."""

from pyspark.sql import DataFrame

from tallybook.functions.dates import local_date, utc_date
from tallybook.functions.frames import derive, case_when, over, project, summarize
from tallybook.functions.text import is_one_of, parse_amount, parse_date, parse_number

# The servicing system's names for the fields that the mart reads.
RATE_FIELD = "loan__Interest_Rate__c"
CHARGE_OFF_DATE_FIELD = "loan__Charged_Off_Date__c"
CHARGE_OFF_PRINCIPAL_FIELD = "loan__Charged_Off_Principal__c"
CHARGE_OFF_INTEREST_FIELD = "loan__Charged_Off_Interest__c"
BANKRUPTCY_FIELD = "Bankruptcy_Status__c"
WAIVER_FIELD = "loan__Interest_Waived__c"

CHARGE_OFF_FIELDS = (
    CHARGE_OFF_DATE_FIELD,
    CHARGE_OFF_PRINCIPAL_FIELD,
    CHARGE_OFF_INTEREST_FIELD,
    BANKRUPTCY_FIELD,
)
LEDGER_FIELDS = (*CHARGE_OFF_FIELDS, WAIVER_FIELD)
IS_BANKRUPTCY_FILING = f"field = '{BANKRUPTCY_FIELD}' AND newvalue = 'Filed'"
LENDER_TIME_ZONE = "America/Chicago"

# The id breaks ties between edits with the same timestamp.
EDIT_ORDER = ("createddate", "history_id")


def filter_field_edits(history: DataFrame, *fields: str) -> DataFrame:
    """Filter to edits of exactly these fields, using a predicate that is pushed down to the scan."""
    return history.where(is_one_of("field", *fields))


def rate_edits(history: DataFrame) -> DataFrame:
    """Return every interest rate edit with its UTC date. Missing or unparseable rates default to 0."""
    return project(
        filter_field_edits(history, RATE_FIELD),
        "loan_id",
        *EDIT_ORDER,
        chng_dt=utc_date("createddate"),
        prev_int_rate=f"coalesce({parse_number('oldvalue')}, 0)",
        curr_int_rate=f"coalesce({parse_number('newvalue')}, 0)",
    )


def extract_waivers(history: DataFrame, time_zone: str = LENDER_TIME_ZONE) -> DataFrame:
    """Return every interest waiver, dated in the lender's time zone. Unparseable amounts are null."""
    return project(
        filter_field_edits(history, WAIVER_FIELD),
        "loan_id",
        interest_waived_date=local_date("createddate", time_zone),
        int_waived=parse_amount("newvalue"),
    )


def extract_ledger_events(history: DataFrame) -> DataFrame:
    """Extract waivers and charge-offs in a single pass over the log. Each row represents ``copies`` identical events.

    Each charge-off date ever logged for a loan is an event, with the loan's latest logged amounts. The
    mart counts it once per log entry, multiplied by the loan's number of bankruptcy filings, if any.
    ``is_latest`` is true for the most recently logged date and for every waiver.
    """

    def latest_edit_expr(field: str) -> str:
        return (
            f"max(if(field = '{field}', struct({', '.join(EDIT_ORDER)}, amount), NULL))"
        )

    is_waiver = f"field = '{WAIVER_FIELD}'"
    date_cases = [
        (is_waiver, local_date("createddate", LENDER_TIME_ZONE)),
        (f"field = '{CHARGE_OFF_DATE_FIELD}'", parse_date("newvalue")),
    ]
    edits = derive(
        filter_field_edits(history, *LEDGER_FIELDS),
        event_dt=case_when(date_cases),
        amount=parse_amount("newvalue"),
    )
    aggregated = summarize(
        edits,
        [
            "loan_id",
            "event_dt",
            f"if({is_waiver}, struct(event_dt, amount), NULL) AS waiver",
        ],
        entries="count(*)",
        logged=f"max(if(event_dt IS NULL, NULL, struct({', '.join(EDIT_ORDER)})))",
        filings=f"count_if({IS_BANKRUPTCY_FILING})",
        principal=latest_edit_expr(CHARGE_OFF_PRINCIPAL_FIELD),
        interest=latest_edit_expr(CHARGE_OFF_INTEREST_FIELD),
    )
    # Propagate amounts and filings from the loan's single undated row to its charge-off rows.
    # Each waiver is in its own window partition.
    window = over(["loan_id", "waiver"])
    propagated_cols = {
        name: f"max({name}) {window}" for name in ("filings", "principal", "interest")
    }
    return project(
        derive(
            aggregated, **propagated_cols, is_latest=f"logged = max(logged) {window}"
        ).where("event_dt IS NOT NULL"),
        "loan_id",
        "event_dt",
        "is_latest",
        is_charge_off="waiver IS NULL",
        prin_chrg_off="if(waiver IS NULL, principal.amount, 0)",
        int_chrg_off="if(waiver IS NULL, interest.amount, 0)",
        int_waived="if(waiver IS NULL, 0, waiver.amount)",
        bankruptcy_flag="int(filings > 0)",
        copies="entries * greatest(filings, 1)",
    )


def first_bankruptcy_filings(history: DataFrame) -> DataFrame:
    """Return ``filed_dt``, the date of each loan's first logged bankruptcy filing."""
    return summarize(
        history.where(IS_BANKRUPTCY_FILING),
        ["loan_id"],
        filed_dt=f"min({utc_date('createddate')})",
    )
