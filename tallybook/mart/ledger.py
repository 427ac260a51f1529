"""The daily ledger: all monetary transactions, aggregated by loan, day and reversal state."""

from pyspark.sql import DataFrame

from tallybook.functions.dates import utc_date
from tallybook.functions.frames import derive, project, union_by_name, summarize
from tallybook.functions.money import cast_amount, cast_total, to_cents, sum_columns
from tallybook.functions.text import is_one_of
from tallybook.mart import change_log

LEDGER_KEY = ("loan_id", "loan_transaction_date", "loan_reversal_date", "revs_flag")
PAYMENT_AMOUNTS = (
    "prin_pmt",
    "int_pmt",
    "prin_refi",
    "int_refi",
    "prin_recovery_pmt",
    "int_recovery_pmt",
)
SERVICING_AMOUNTS = (
    "prin_bal_adj",
    "prin_chrg_off",
    "int_chrg_off",
    "int_reschd_adj",
    "int_waived",
)
LEDGER_AMOUNTS = (
    *PAYMENT_AMOUNTS,
    "prin_bal_adj",
    "prin_chrg_off",
    "int_chrg_off",
    "int_reschd_adj",
    "grs_disb_amt",
    "net_disb_amt",
    "int_waived",
)

# The servicing system's transaction types. Upward adjustments are also booked as disbursals,
# so the ledger excludes them.
RESCHEDULE = "Reschedule"
CHARGE_OFF = "Charge Off"
PRINCIPAL_REDUCTION = "PrincipalAdjustment-Subtract"
PRINCIPAL_ADDITION = "PrincipalAdjustment-Add"

# A refinance payoff stores the new loan's name in its cheque number field.
REFINANCE_NOTE = "Refinanced by "
LOAN_NAME_LENGTH = 12

# Plugs can cause an amount to be included in a balance up to four times.
MAX_TURNOVER_CENTS = 2**63 // 4

# Below this turnover, every balance fits the 18-digit amount type with a digit to spare.
SMALL_TURNOVER_CENTS = 10**17 // 4

_TURNOVER_EXPR = " + ".join(
    f"abs(coalesce(double({name}), 0))" for name in LEDGER_AMOUNTS
)

PAYMENT_KINDS = {
    "pmt": "NOT recovery AND refinance_ref IS NULL",
    "refi": "NOT recovery AND refinance_ref IS NOT NULL",
    "recovery_pmt": "recovery",
}

# A reversed row's last-modified timestamp gives its reversal date.
REVERSAL_COLUMNS = {
    "loan_reversal_date": f"if(reversed, {utc_date('modified_ts')}, NULL)",
    "revs_flag": "int(reversed IS TRUE)",
}


def split_payments(payments: DataFrame) -> DataFrame:
    """Split principal and interest into columns by payment type. Columns for other types are null."""
    amounts = {
        f"{prefix}_{payment_type}": f"if({condition}, {amount}, NULL)"
        for payment_type, condition in PAYMENT_KINDS.items()
        for prefix, amount in (("prin", "principal"), ("int", "interest"))
    }
    new_loan_name = (
        f"substring(cheque_number, {len(REFINANCE_NOTE) + 1}, {LOAN_NAME_LENGTH})"
    )
    return project(
        payments,
        "payment_id",
        "loan_id",
        loan_transaction_date="transaction_date",
        **REVERSAL_COLUMNS,
        **amounts,
        refi_loan_name=f"if({PAYMENT_KINDS['refi']}, {new_loan_name}, NULL)",
    )


def refinance_payoffs(payments: DataFrame) -> DataFrame:
    """Return unreversed refinance payments that name the new loan, in the `split_payments` schema."""
    return split_payments(payments.where(PAYMENT_KINDS["refi"])).where(
        "revs_flag = 0 AND refi_loan_name IS NOT NULL"
    )


def filter_cleared_disbursals(disbursals: DataFrame) -> DataFrame:
    """Return cleared, unreversed disbursals. Rows where either flag is null are excluded."""
    return disbursals.where("cleared = true AND reversed = false")


def disbursal_entries(disbursals: DataFrame) -> DataFrame:
    """Return cleared, unreversed disbursals with the ledger's column names."""
    return project(
        filter_cleared_disbursals(disbursals),
        "disbursal_id",
        "loan_id",
        loan_transaction_date="disbursal_date",
        grs_disb_amt="disbursed_amt",
        net_disb_amt="financed_amt",
    )


def filter_servicing_transactions(transactions: DataFrame) -> DataFrame:
    """Return the non-payment transactions to include in the ledger.

    Keeps all principal reductions, the most recently created reschedules per loan and day, and the
    charge-offs on the date of each loan's latest unreversed charge-off.
    """
    candidates = derive(
        transactions.where(
            is_one_of("txn_type", RESCHEDULE, CHARGE_OFF, PRINCIPAL_REDUCTION)
        ),
        is_reschedule=f"txn_type = '{RESCHEDULE}'",
        entered=f"if(txn_type = '{RESCHEDULE}', unix_micros(createddate), 0)",
    )
    latest_keys = summarize(
        candidates.where(
            f"is_reschedule OR (txn_type = '{CHARGE_OFF}' AND reversed IS NOT TRUE)"
        ),
        ["loan_id", "txn_type", "if(is_reschedule, txn_date, NULL) AS reschedule_day"],
        txn_date="max(txn_date)",
        entered="max(entered)",
        is_last="true",
    )
    flagged = candidates.join(
        latest_keys, ["loan_id", "txn_type", "txn_date", "entered"], "left"
    )
    return project(
        flagged.where(f"is_last OR txn_type = '{PRINCIPAL_REDUCTION}'"),
        "txn_id",
        "loan_id",
        loan_transaction_date="txn_date",
        **REVERSAL_COLUMNS,
        tran_type="txn_type",
        prin_bal_adj=f"if(txn_type = '{PRINCIPAL_REDUCTION}', txn_amt, 0)",
        prin_chrg_off="charged_off_principal",
        int_chrg_off="charged_off_interest",
        int_reschd_adj="if(is_reschedule, total_interest_due, 0)",
    )


def weighted_servicing_events(
    transactions: DataFrame, history: DataFrame, deduplicate_charge_offs: bool = False
) -> DataFrame:
    """Combine filtered servicing transactions, waivers, and change log charge-offs for loans with none posted.

    Each row represents ``copies`` identical events. With ``deduplicate_charge_offs``, a loan keeps one change
    log charge-off, on the most recently logged date, regardless of how many dates or bankruptcies were logged.
    ``true_copies`` always holds the deduplicated count.
    """
    posted = filter_servicing_transactions(transactions)
    charged_off = project(
        posted.where("greatest(prin_chrg_off, int_chrg_off) > 0"),
        "loan_id",
        is_charge_off="true",
    )
    deduplicated_copies = "if(is_charge_off, bigint(is_latest), copies)"
    logged = derive(
        change_log.extract_ledger_events(history).join(
            charged_off.distinct(), ["loan_id", "is_charge_off"], "left_anti"
        ),
        loan_transaction_date="event_dt",
        revs_flag="0",
        prin_bal_adj=cast_amount("0"),
        int_reschd_adj=cast_amount("0"),
        tran_type=f"if(is_charge_off, '{CHARGE_OFF}', 'Interest Waived')",
        copies=deduplicated_copies if deduplicate_charge_offs else "copies",
        true_copies=deduplicated_copies,
    )
    posted = derive(
        posted,
        bankruptcy_flag="0",
        int_waived=cast_amount("0"),
        copies="1L",
        true_copies="1L",
    )
    events = union_by_name(posted, logged.where("copies > 0"))
    return project(
        events,
        *LEDGER_KEY,
        "bankruptcy_flag",
        "tran_type",
        *SERVICING_AMOUNTS,
        "copies",
        "true_copies",
    )


def movements(
    payments: DataFrame, weighted_events: DataFrame, disbursals: DataFrame
) -> DataFrame:
    """Union payments, servicing events and disbursals into one schema. Amounts that do not apply are null."""
    servicing_rows = project(
        weighted_events,
        *LEDGER_KEY,
        "tran_type",
        bankruptcy_flag="bankruptcy_flag * copies",
        **{amount: cast_total(f"{amount} * copies") for amount in SERVICING_AMOUNTS},
    )
    disbursal_rows = derive(
        disbursal_entries(disbursals).drop("disbursal_id"),
        revs_flag="0",
        tran_type="'Disbursal'",
    )
    payment_rows = project(
        split_payments(payments), *LEDGER_KEY, *PAYMENT_AMOUNTS, tran_type="'Payment'"
    )
    return union_by_name(payment_rows, servicing_rows, disbursal_rows)


def daily_ledger(all_movements: DataFrame) -> DataFrame:
    """Sum movements by ledger key. Partial aggregation reduces skewed loans to daily rows before the shuffle."""
    return summarize(
        all_movements,
        LEDGER_KEY,
        bankruptcy_flag="coalesce(sum(bankruptcy_flag), 0)",
        **sum_columns(*LEDGER_AMOUNTS),
    )


def daily_ledger_cents(all_movements: DataFrame) -> DataFrame:
    """Return the daily ledger amounts in cents, as input to the balance roll."""
    sum_exprs = {name: f"coalesce(sum({to_cents(name)}), 0)" for name in LEDGER_AMOUNTS}
    return summarize(all_movements, LEDGER_KEY, **sum_exprs)


def check_overflow(all_movements: DataFrame) -> None:
    """Raise `OverflowError` if a loan's turnover is large enough that its balances in cents could exceed 64 bits."""
    loan_turnover = summarize(
        all_movements, ["loan_id"], cents=f"100 * sum({_TURNOVER_EXPR})"
    )
    if loan := loan_turnover.where(f"cents >= {MAX_TURNOVER_CENTS}").first():
        raise OverflowError(
            f"The amounts of loan {loan.loan_id} are too large to be added up in cents"
        )


def has_small_turnover(ledger_cents: DataFrame) -> bool:
    """Return whether total turnover across all loans is low enough for every balance to fit the amount type."""
    return (
        summarize(ledger_cents, [], cents=f"coalesce(sum({_TURNOVER_EXPR}), 0)")
        .first()
        .cents
        < SMALL_TURNOVER_CENTS
    )


def ledger_to_cents(ledger: DataFrame) -> DataFrame:
    """Convert an existing daily ledger to the `daily_ledger_cents` format."""
    return project(
        ledger, *LEDGER_KEY, **{name: to_cents(name) for name in LEDGER_AMOUNTS}
    )
