"""A loan servicing data mart on Spark: ledger, rate history, daily balance roll-forward and downstream jobs."""

from tallybook.plans.book import LoanBook
from tallybook.session import build_session
from tallybook.sources.tables import CatalogSources, Sources

__all__ = ["CatalogSources", "LoanBook", "Sources", "build_session"]
