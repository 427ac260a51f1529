"""The loan book: source tables and run settings, wired to every dataset that the mart derives from them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import cached_property, wraps
from math import ceil
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import date_literal, utc_midnight
from tallybook.functions.frames import derive
from tallybook.mart import (
    change_log,
    closures,
    delinquency,
    dimension,
    endings,
    ledger,
    rates,
    roll,
    spine,
)
from tallybook.mart.interest import INTEREST_COLUMNS, rate_states, with_interest
from tallybook.mart.principal import PRINCIPAL_COLUMNS, with_principal
from tallybook.mart.timeline import build_booked_intervals
from tallybook.sources.calendar import Calendar
from tallybook.sources.scratch import materialize
from tallybook.sources.tables import Sources

# A fixed default keeps the wall clock out of the results; scheduled runs pass their own date.
DEFAULT_RUN_DATE = date(2024, 7, 1)
DEFAULT_PARTNER_BANK = "Quillmere Bank"

# Spark sizes tasks by the bytes they read, but a loan's few marks turn into hundreds of days.
LOANS_PER_TASK = 8_000

# A payment takes some 25 bytes in a file, and its ledger row with 14 wide sums twenty times that in memory.
PAYMENTS_PER_TASK = 150_000


def dataset(build: Callable[["LoanBook"], DataFrame]) -> cached_property:
    """Declare a dataset of the book: a plan that is built once, unless a frame of that name is given."""

    @wraps(build)
    def given_or_built(book: "LoanBook") -> DataFrame:
        return (
            book.given[build.__name__] if build.__name__ in book.given else build(book)
        )

    return cached_property(given_or_built)


@dataclass(frozen=True, eq=False)
class LoanBook:
    """One run over one set of sources. The roll covers the days before ``run_date``.

    ``partner_bank`` decides the balance-sheet type. With ``single_charge_offs``, a loan that is charged off
    only in the change log is charged off once, on the date logged last. With ``repair_closures``, the roll
    takes the closing dates that the ledger supports and shows no interest after them. Frames in ``given``
    take the place of the datasets of the same name, which is how a job builds on tables that are already stored.
    """

    sources: Sources
    run_date: date = DEFAULT_RUN_DATE
    partner_bank: str = DEFAULT_PARTNER_BANK
    single_charge_offs: bool = False
    repair_closures: bool = False
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(
        cls, spark: SparkSession, source: "Source", run_date: date | None = None
    ) -> Self:
        """The book for a folder of source tables; a book is passed through. ``run_date`` overrides its own."""
        book = source if isinstance(source, cls) else cls(Sources(spark, str(source)))
        return (
            book
            if run_date in (None, book.run_date)
            else book.over(book.sources, run_date)
        )

    def over(self, sources: Sources, run_date: date | None = None) -> Self:
        """A book with the same settings that derives everything afresh from ``sources``."""
        return replace(
            self, sources=sources, run_date=run_date or self.run_date, given={}
        )

    def as_run_on(self, run_date: date) -> Self:
        """The book as an earlier run saw it, with only what was known when ``run_date`` began."""
        return self.over(self.sources.as_known(utc_midnight(run_date)), run_date)

    def counted_once(self) -> Self:
        """The book without the mart's repeats: a redelivered row or a logged charge-off counts a single time."""
        return replace(self, single_charge_offs=True).over(
            replace(self.sources, deduplicated=True)
        )

    def using(self, **datasets: DataFrame) -> Self:
        """This book with just these datasets given. Any given before are dropped, as they may no longer agree."""
        return replace(self, given=datasets)

    def staging(self, *names: str) -> Self:
        """This book with the named datasets computed now, in that order, for queries that share them."""
        book = self
        for name in names:
            if name not in book.given:
                book = book.using(
                    **book.given, **{name: materialize(getattr(book, name), name)}
                )
        return book

    def shared(self) -> Self:
        """This book with the roll and what leads to it staged, so that each further report costs little."""
        return self.staging(
            "edits",
            "loans",
            "ledger",
            "instalments",
            "open_verdicts",
            "rate_history",
            "roll",
        )

    @property
    def ledger_rules(self) -> dict[str, bool]:
        """The settings on which the ledger's rows depend."""
        return {
            "single_charge_offs": self.single_charge_offs,
            "deduplicated": self.sources.deduplicated,
        }

    @property
    def rules(self) -> dict[str, bool]:
        """The settings on which any of the mart's five tables depends."""
        return {**self.ledger_rules, "repair_closures": self.repair_closures}

    @property
    def cutoff(self) -> datetime:
        """The moment before which the sources are expected to be complete."""
        return min(filter(None, [utc_midnight(self.run_date), self.sources.cutoff]))

    @property
    def report_day(self) -> str:
        """The day before the run date, on which current positions are taken, as a SQL constant."""
        return date_literal(self.run_date - timedelta(days=1))

    @property
    def calendar(self) -> Calendar:
        """The days that the run covers."""
        return self.sources.calendar.before(self.run_date)

    @property
    def tasks(self) -> int:
        """How many tasks share the work that multiplies rows: equally many for every core, so that none is left idle."""
        cores = self.sources.spark.sparkContext.defaultParallelism
        return cores * max(1, ceil(self.sources.loan_count / LOANS_PER_TASK / cores))

    @property
    def ledger_tasks(self) -> int:
        """How many tasks or buckets share the rows of the whole ledger."""
        partitions = int(self.sources.spark.conf.get("spark.sql.shuffle.partitions"))
        least = min(partitions, self.sources.spark.sparkContext.defaultParallelism)
        return max(least, ceil(self.sources.payment_count / PAYMENTS_PER_TASK))

    @cached_property
    def has_small_turnover(self) -> bool:
        """Whether every balance fits the type of a single amount."""
        return ledger.has_small_turnover(self.bookings)

    @dataset
    def lookup(self) -> DataFrame:
        """Branches, products and advertising methods."""
        return self.sources.lookup("loan_lookup")

    @dataset
    def accounts(self) -> DataFrame:
        """The rows of ``loan_account`` that the mart covers."""
        return dimension.filter_in_scope_loans(
            self.sources["loan_account"], self.run_date
        )

    def with_bs_type(self, accounts: DataFrame) -> DataFrame:
        """Rows of ``loan_account`` with their bank and balance-sheet type."""
        return dimension.with_balance_sheet_type(
            dimension.with_bank(accounts, self.lookup), self.partner_bank
        )

    def with_application(self, accounts: DataFrame) -> DataFrame:
        """Rows of ``loan_account`` with their application and credit score."""
        return dimension.with_application(accounts, self.sources["loan_application"])

    def with_customer(self, accounts: DataFrame) -> DataFrame:
        """Rows of ``loan_account`` with their application and customer."""
        return dimension.with_customer(
            self.with_application(accounts), self.sources["contact"]
        )

    def with_risk(self, accounts: DataFrame) -> DataFrame:
        """Rows of ``loan_account`` with their application, bank, balance-sheet type and risk segment."""
        return dimension.with_risk_segment(
            self.with_bs_type(self.with_application(accounts))
        )

    @dataset
    def risk_segments(self) -> DataFrame:
        """The risk segment of each loan that the mart covers."""
        return dimension.published(
            self.with_risk(self.accounts), "loan_id", "app_risk_segment"
        )

    @dataset
    def loans(self) -> DataFrame:
        """The loans in the roll, with their first day, closing date and contract rate."""
        disbursals = self.sources["disbursal_transaction"]
        snapshot = self.sources.latest_snapshot
        recorded = spine.funded_loans(
            self.accounts, disbursals, snapshot, self.calendar
        )
        if not self.repair_closures:
            return recorded
        return closures.apply_close_date_corrections(
            recorded, self.staging("closure_corrections").closure_corrections
        )

    @dataset
    def closure_corrections(self) -> DataFrame:
        """The recorded closing dates that the unreversed movements, each counted once, contradict."""
        book = replace(self, repair_closures=False).counted_once()
        standing = book.using(bookings=book.bookings.where("revs_flag = 0"))
        return closures.find_close_date_corrections(
            closures.compute_settlements(standing.booked(), self.calendar)
        )

    @dataset
    def edits(self) -> DataFrame:
        """The twentieth of the change log that ledger and rates read. Staged, it gives both a single scan."""
        return change_log.filter_field_edits(
            self.sources["account_history"],
            change_log.RATE_FIELD,
            *change_log.LEDGER_FIELDS,
        )

    @dataset
    def servicing_events(self) -> DataFrame:
        """Adjustments, charge-offs and waivers, weighted by ``copies``."""
        return ledger.weighted_servicing_events(
            self.sources["other_transaction"], self.edits, self.single_charge_offs
        )

    @dataset
    def movements(self) -> DataFrame:
        """Every movement of money."""
        payments = self.sources["payment_transaction"]
        disbursals = self.sources["disbursal_transaction"]
        return ledger.movements(payments, self.servicing_events, disbursals)

    @dataset
    def ledger(self) -> DataFrame:
        """The daily ledger.

        Most movements are a ledger row of their own, so summing them first would only hold a whole input split in
        memory. They are dealt out by the full key instead, which spreads a hot loan by its days.
        """
        return ledger.daily_ledger(
            self.movements.repartition(self.ledger_tasks, *ledger.LEDGER_KEY)
        )

    @dataset
    def bookings(self) -> DataFrame:
        """The daily ledger in cents. In ANSI mode Spark stops at an overflow; otherwise the range is checked first."""
        if self.sources.spark.conf.get("spark.sql.ansi.enabled").lower() != "true":
            ledger.check_overflow(self.given.get("ledger", self.movements))
        return (
            ledger.ledger_to_cents(self.ledger)
            if "ledger" in self.given
            else ledger.daily_ledger_cents(self.movements)
        )

    @dataset
    def eves(self) -> DataFrame:
        """The day before every due date."""
        return rates.eves(self.sources["repayment_schedule"])

    @dataset
    def rate_changes(self) -> DataFrame:
        """Net rate changes, classified and dated against the ledger."""
        changes = rates.net_changes(change_log.rate_edits(self.edits))
        return rates.classify_changes(changes, self.eves, self.bookings)

    @dataset
    def rate_history(self) -> DataFrame:
        """The intervals in which each rate was in force."""
        return rates.rate_intervals(self.rate_changes)

    @dataset
    def instalments(self) -> DataFrame:
        """The latest version of every instalment."""
        return delinquency.instalments(self.sources["repayment_schedule"])

    @dataset
    def periods(self) -> DataFrame:
        """Numbered billing periods."""
        return delinquency.periods(self.instalments)

    @dataset
    def progress(self) -> DataFrame:
        """Stretches of what is due and paid within the running period, in cents."""
        if self.given.keys() & {"bookings", "ledger"}:
            paid = delinquency.daily_payments_from_ledger(self.bookings)
        else:
            paid = delinquency.daily_payments(self.sources["payment_transaction"])
        return delinquency.build_payment_progress(
            self.loans, self.periods, paid, self.calendar, self.tasks
        )

    @dataset
    def verdicts(self) -> DataFrame:
        """The periods that have days in the roll, judged paid or missed."""
        return delinquency.verdicts(self.progress)

    @dataset
    def open_verdicts(self) -> DataFrame:
        """The verdicts without the many periods that begin after a loan's close, which no status depends on."""
        return delinquency.verdicts(self.progress.where("NOT after_close"))

    @dataset
    def standing(self) -> DataFrame:
        """The days on which a loan falls behind or catches up, as timeline states."""
        return delinquency.build_delinquency_states(
            delinquency.find_delinquency_transitions(self.open_verdicts)
        )

    @dataset
    def roll(self) -> DataFrame:
        """The whole roll as stretches. Once it is staged, every report reads its stretches from there."""
        return self.stretches(interest=True, status=True)

    def lives(self, **aggregates: str) -> DataFrame:
        """One row per rolled loan with its event dates, lifetime totals and any further ledger ``aggregates``."""
        return endings.summarize_loan_lifetimes(
            self.loans, self.bookings, self.calendar, **aggregates
        )

    def booked(self, *states: DataFrame) -> DataFrame:
        """Stretches of the amounts as booked, before any plug, in cents."""
        return build_booked_intervals(
            self.loans, self.bookings, self.calendar, self.tasks, states
        )

    def stretches(self, *, interest: bool = False, status: bool = False) -> DataFrame:
        """The roll's principal as stretches. Interest and status each need more sources, so they come on request."""
        if "roll" in self.given:
            return self.given["roll"]
        # Rates are dated against the ledger, which would otherwise be built from the sources twice.
        book = (
            self.staging("bookings")
            if interest and "ledger" not in self.given
            else self
        )
        states = [rate_states(book.rate_history)] if interest else []
        if status:
            states.append(book.standing)
        return self.balanced(book.booked(*states), interest=interest, status=status)

    def balanced(self, booked: DataFrame, *, interest: bool, status: bool) -> DataFrame:
        """Turn `booked` stretches, which must have the rate states for ``interest`` and so on, into the roll's."""
        rows = with_principal(booked)
        if interest:
            rows = with_interest(rows, self.calendar)
        if self.repair_closures:
            closed = (*PRINCIPAL_COLUMNS, *(INTEREST_COLUMNS if interest else ()))
            rows = derive(
                rows,
                **{
                    column: f"if(loan_active_flag = 1, {column}, 0)"
                    for column in closed
                },
            )
        if status:
            rows = delinquency.with_status(rows, self.calendar)
        return roll.finalize_amounts(rows)


Source = str | LoanBook
