"""Helpers to compute expected results from the SQL definitions in DuckDB and compare them with Spark output."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallybook import definitions
from tallybook.plans.book import DEFAULT_RUN_DATE, LoanBook
from tallybook.sources.schemas import SOURCE_SCHEMAS


class Expected:
    """In-process DuckDB database over a folder of source tables. Each definition is materialized on first use."""

    def __init__(self, folder: str, run_date: date = DEFAULT_RUN_DATE):
        self.run_date = run_date
        self.db = duckdb.connect()
        self.db.execute("SET TimeZone = 'UTC'")
        self.built: set[str] = set()
        for table in SOURCE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            self.db.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )

    def query(self, sql: str) -> pa.Table:
        for name in definitions.needed_by(sql):
            if name not in self.built:
                self.db.execute(
                    f"CREATE TABLE {name} AS {definitions.render_definition(name, self.run_date)}"
                )
                self.built.add(name)
        return self.db.sql(sql).to_arrow_table()

    def rows(self, sql: str) -> list[dict]:
        return self.query(sql).to_pylist()

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}")


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas (column names, order and types) and equal rows in any order, with a tolerance for floats."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name].cast(field.type)
        if left.equals(right):
            continue
        if pa.types.is_floating(field.type):
            is_match = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-10, atol=1e-7, equal_nan=True
            )
            is_match &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            is_match = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatches = np.flatnonzero(~is_match)
        assert not mismatches.size, (
            f"{field.name} differs in {mismatches.size} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}, expected\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


class ByLoan:
    """A small collected result for checks against hand-computed values. Dates become strings and decimals floats."""

    def __init__(self, rows: DataFrame):
        self.rows = [
            {name: _to_plain_value(value) for name, value in row.items()}
            for row in rows.toArrow().to_pylist()
        ]

    def __call__(self, loan_id: str | None, *columns: str) -> list[tuple]:
        """Return ``columns`` for the loan's rows, sorted by those columns with nulls last."""
        return self.where(*columns, loan_id=loan_id)

    def where(self, *columns: str, **filters: object) -> list[tuple]:
        """Return ``columns`` for the rows matching ``filters``, sorted by those columns with nulls last."""
        matches = [
            tuple(row[column] for column in columns)
            for row in self.rows
            if filters.items() <= row.items()
        ]
        return sorted(
            matches, key=lambda row: [(value is None, value) for value in row]
        )

    def on(self, loan_id: str, snapshot_date: str, *columns: str) -> tuple:
        (row,) = (
            row[1:]
            for row in self(loan_id, "snapshot_dt", *columns)
            if row[0] == snapshot_date
        )
        return row


def run_queries_concurrently(
    book: LoanBook, *queries: Callable[..., DataFrame]
) -> dict[str, ByLoan]:
    """Return results keyed by query name. Queries run concurrently because a single one leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: ByLoan(query(book.sources.spark, book)), queries
        )
        return {query.__name__: result for query, result in zip(queries, results)}


def _to_plain_value(value: object) -> object:
    return (
        float(value)
        if isinstance(value, Decimal)
        else str(value) if isinstance(value, date) else value
    )
