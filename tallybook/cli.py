"""The commands that a scheduler calls."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallybook.audits import activity, allocation, postings, roll, sampling
from tallybook.functions.dates import utc_midnight
from tallybook.functions.text import is_one_of
from tallybook.jobs import (
    arrivals,
    catch_up,
    incremental,
    ingest,
    journal,
    layout,
    nightly,
    repair,
    tape,
    validation,
)
from tallybook.jobs.mart import Mart
from tallybook.jobs.totals import recorded, recounted
from tallybook.mart.ledger import LEDGER_KEY
from tallybook.models import behaviour, credit, forecast
from tallybook.plans import (
    balances,
    carry,
    delinquency,
    dimension,
    history,
    ledger,
    rates,
)
from tallybook.plans.book import DEFAULT_PARTNER_BANK, LoanBook
from tallybook.reports import (
    aging,
    cash,
    close,
    customers,
    economics,
    fees,
    losses,
    portfolio,
    prepayment,
)
from tallybook.session import build_session
from tallybook.sources.tables import CatalogSources, Sources
from tallybook.streaming import change_log, payments


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``modules`` that take a session first, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and next(iter(inspect.signature(function).parameters), "") == "spark"
    }


STAGES = _discover_queries(
    balances, carry, delinquency, dimension, history, ledger, rates
)
REPORTS = _discover_queries(
    aging, cash, close, customers, economics, fees, losses, portfolio, prepayment
)
AUDITS = _discover_queries(activity, allocation, arrivals, postings, roll, sampling)
MODELS = _discover_queries(behaviour, credit, forecast)
STREAMS = _discover_queries(change_log, payments)
QUERIES = {**STAGES, **REPORTS, **AUDITS, **MODELS}


def _nightly(book: LoanBook, mart: Mart, options: argparse.Namespace) -> None:
    """Rebuild the five tables of the mart."""
    nightly.nightly_rebuild(
        mart.spark, book, target=mart.target, resume=options.resume
    ).show(truncate=False)


def _catch_up(book: LoanBook, mart: Mart, _options: argparse.Namespace) -> None:
    """Bring the mart to the run date from wherever it stands, and log the request. Fails if that is refused."""
    entry = (
        catch_up.catch_up(mart.spark, book, target=mart.target)
        .orderBy("request_number", ascending=False)
        .first()
    )
    print(*(f"{name}: {value}" for name, value in entry.asDict().items()), sep="\n")
    if entry.outcome == catch_up.REFUSED:
        raise SystemExit(entry.reason)


def _refresh(book: LoanBook, mart: Mart, options: argparse.Namespace) -> None:
    """Advance the stored mart, writing only the ledger rows and loan-months that changed."""
    incremental.refresh_mart(
        book, mart, options.since and utc_midnight(options.since)
    ).show(truncate=False)


def _lay_out(book: LoanBook, mart: Mart, _options: argparse.Namespace) -> None:
    """Copy the sources to the target, a new folder, in dated folders of which a refresh can skip most."""
    layout.lay_out_sources(mart.spark, book, mart.target).groupBy(
        "table_name"
    ).sum().show(truncate=False)


def _journal(book: LoanBook, mart: Mart, _options: argparse.Namespace) -> None:
    """Post the ledger to a double-entry journal."""
    journal.general_ledger_journal(mart.spark, book, mart.target)


def _statement(_book: LoanBook, mart: Mart, options: argparse.Namespace) -> None:
    """Print the stored ledger rows of some loans, reading only their buckets."""
    rows = (
        mart.ledger.read()
        .where(is_one_of("loan_id", *options.loans))
        .orderBy(*LEDGER_KEY)
    )
    for row in (rows.columns, *rows.collect()):
        print(*row, sep="\t")


def _recount(_book: LoanBook, mart: Mart, _options: argparse.Namespace) -> None:
    """Read the whole stored roll, and fail unless it has the control totals on record."""
    roll_table = mart.pinned().roll
    expected = recorded(roll_table).first()
    found = recounted(roll_table).first()
    if found != expected:
        raise SystemExit(
            f"The roll has {found.asDict()}, but {expected.asDict()} is on record"
        )


def _backfill(book: LoanBook, mart: Mart, options: argparse.Namespace) -> None:
    """Rebuild some months of the stored roll."""
    incremental.backfill_roll(book, mart, options.months)


def _validate(book: LoanBook, mart: Mart, _options: argparse.Namespace) -> None:
    """Check the feeds and the change log, and store what fails."""
    validation.history_value_quarantine(mart.spark, book, mart.target)
    validation.source_validation(mart.spark, book, mart.target).orderBy(
        "table_name", "check_name"
    ).show(100, False)


def _repair(book: LoanBook, mart: Mart, _options: argparse.Namespace) -> None:
    """Republish the roll with corrected closing dates."""
    repair.closure_date_repair(mart.spark, book, mart.target)


def _publish(_book: LoanBook, mart: Mart, options: argparse.Namespace) -> None:
    """Name the five stored tables in a catalog schema; every later write keeps the names current."""
    mart.name_in(options.schema)


def _superseded(_book: LoanBook, mart: Mart, _options: argparse.Namespace) -> None:
    """Print the paths that the mart no longer needs, for a retention job to remove."""
    for path in mart.superseded_paths():
        print(path)


def _tape(book: LoanBook, mart: Mart, options: argparse.Namespace) -> None:
    """Deliver the month-end loan tape as CSV files per legal entity, and print their folder."""
    tape.loan_tape_export(mart.spark, book, options.cutoff, mart.target)
    print(tape.get_delivery_path(mart, options.cutoff))


def _land(_book: LoanBook, mart: Mart, options: argparse.Namespace) -> None:
    """Load the payment extract files in the source folder."""
    ingest.land_payments(mart.spark, options.source, mart.target)


def _query(book: LoanBook, mart: Mart, options: argparse.Namespace) -> None:
    """Store the results of stages, reports, audits or models as tables of the same names."""
    if options.share_roll:
        book = book.shared()
    for name in options.names:
        mart.table(name).replace(
            QUERIES[name](mart.spark, book), {"run_date": book.run_date.isoformat()}
        )


def _stream(_book: LoanBook, mart: Mart, options: argparse.Namespace) -> None:
    """Let a streaming job work off what has arrived since its last call."""
    STREAMS[options.name](mart.spark, options.source, f"{mart.target}/{options.name}")


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _format_query_catalog(queries: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {queries[name].__doc__.splitlines()[0]}"
        for name in sorted(queries)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybook")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, named: Mapping[str, Callable] | None = None
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            epilog=_format_query_catalog(named or {}),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        needs_sources = run not in (_publish, _superseded, _statement, _recount)
        sub.add_argument(
            "--source", required=needs_sources, help="folder of the source tables"
        )
        sub.add_argument(
            "--catalog",
            action="store_true",
            help="the source is a catalog schema, not a folder",
        )
        sub.add_argument("--target", required=True, help="folder of the mart")
        sub.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=datetime.now(UTC).date(),
            help="default: today",
        )
        sub.add_argument("--partner-bank", default=DEFAULT_PARTNER_BANK)
        sub.add_argument(
            "--single-charge-offs",
            action="store_true",
            help="count one logged charge-off per loan",
        )
        sub.add_argument(
            "--repair-closures",
            action="store_true",
            help="use the closing dates that repair would",
        )
        return sub

    command(_nightly).add_argument(
        "--resume", action="store_true", help="keep what a stopped run has finished"
    )
    command(_refresh).add_argument(
        "--since",
        type=date.fromisoformat,
        help="also take rows stamped from this day on",
    )
    command(_statement).add_argument("loans", nargs="+", metavar="loan_id")
    command(_backfill).add_argument("months", type=_month, nargs="+", metavar="YYYY-MM")
    command(_publish).add_argument(
        "schema", help="the schema, which is created if need be"
    )
    command(_tape).add_argument("cutoff", type=date.fromisoformat, help="a month-end")
    for run in (
        _catch_up,
        _validate,
        _repair,
        _land,
        _lay_out,
        _journal,
        _recount,
        _superseded,
    ):
        command(run)
    query = command(_query, QUERIES)
    query.add_argument(
        "names",
        nargs="+",
        choices=sorted(QUERIES),
        metavar="name",
        help="any of those below",
    )
    query.add_argument(
        "--share-roll",
        action="store_true",
        help="compute the roll once for all the queries",
    )
    command(_stream, STREAMS).add_argument(
        "name", choices=sorted(STREAMS), metavar="name", help="one of those below"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.catalog and options.run in (_land, _stream):
        parser.error("this command reads files, so its source must be a folder")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallybook").setLevel(logging.INFO)
    spark = spark or build_session()
    sources = (CatalogSources if options.catalog else Sources)(
        spark, options.source, checked=True
    )
    rules = {
        "single_charge_offs": options.single_charge_offs,
        "repair_closures": options.repair_closures,
    }
    book = LoanBook(sources, options.run_date, options.partner_bank, **rules)
    options.run(book, Mart(spark, options.target), options)
