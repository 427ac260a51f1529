"""Reference SQL definitions for validating the Spark jobs against a second engine.

Most queries have an adjacent ``.sql`` file of the same name, in DuckDB's dialect. It computes the result as
directly as possible, at daily grain and without regard for scale, and may reference other definitions.
``$run_date`` expands to the run date, and ``{name as of date}`` to a definition as of an earlier run.
``{name counted once}`` expands to a definition over deduplicated sources with one logged charge-off per loan.
"""

import re
from datetime import date
from functools import cache
from pathlib import Path

from tallybook.plans.book import DEFAULT_RUN_DATE

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_AS_OF_PATTERN = re.compile(r"\{(\w+) as of ([0-9-]+)\}")
_DEDUP_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+) counted once\}")

POINT_IN_TIME_SOURCES_SQL = """
WITH account_history AS (SELECT * FROM account_history WHERE createddate < $cutoff),
disbursal_transaction AS (SELECT * FROM disbursal_transaction WHERE createddate < $cutoff),
repayment_schedule AS (SELECT * FROM repayment_schedule WHERE createddate < $cutoff),
snapshot_loan_account AS (SELECT * FROM snapshot_loan_account WHERE snapshot_dt < $run_date),
payment_transaction AS (
    SELECT * REPLACE (if(modified_ts >= $cutoff, false, reversed) AS reversed)
    FROM payment_transaction WHERE createddate < $cutoff
),
other_transaction AS (
    SELECT * REPLACE (if(modified_ts >= $cutoff, false, reversed) AS reversed)
    FROM other_transaction WHERE createddate < $cutoff
)
"""

DEDUPLICATED_SOURCES_SQL = """
WITH payment_transaction AS (SELECT DISTINCT * FROM payment_transaction),
other_transaction AS (SELECT DISTINCT * FROM other_transaction),
disbursal_transaction AS (SELECT DISTINCT * FROM disbursal_transaction),
account_history AS (
    SELECT DISTINCT * FROM account_history WHERE field NOT IN ('loan__Charged_Off_Date__c', 'Bankruptcy_Status__c')
    UNION ALL
    SELECT * FROM account_history
    WHERE field = 'loan__Charged_Off_Date__c' AND trim(newvalue, ' ') = try_cast(newvalue AS DATE)::VARCHAR
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY createddate DESC, history_id DESC) = 1
)
"""


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.rglob("*.sql")
    }


def render_definition(name: str, run_date: date = DEFAULT_RUN_DATE) -> str:
    """Expand a definition's placeholders, leaving table references to other definitions unresolved."""
    sql = _load_sql_files()[name].replace("$run_date", f"DATE '{run_date}'")
    sql = _DEDUP_PLACEHOLDER_PATTERN.sub(
        lambda match: _build_subquery(DEDUPLICATED_SOURCES_SQL, match[1], run_date), sql
    )
    return _AS_OF_PATTERN.sub(
        lambda match: build_as_of_subquery(match[1], date.fromisoformat(match[2])), sql
    )


@cache
def needed_by(sql: str) -> tuple[str, ...]:
    """Return the definitions that ``sql`` depends on, directly or transitively, in topological order."""
    direct_deps = (
        name
        for name in _TABLE_REFERENCE_PATTERN.findall(sql)
        if name in _load_sql_files()
    )
    return tuple(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*needed_by(_load_sql_files()[name]), name)
        )
    )


def build_standalone_query(sql: str, run_date: date = DEFAULT_RUN_DATE) -> str:
    """Prepend the dependencies of ``sql`` as CTEs so that it needs only the source tables."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{render_definition(name, run_date)})"
        for name in needed_by(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM ({sql})" if ctes else sql


def build_as_of_subquery(name: str, run_date: date) -> str:
    """Build a point-in-time subquery for a definition as of ``run_date``."""
    sources_sql = POINT_IN_TIME_SOURCES_SQL.replace(
        "$cutoff", f"TIMESTAMPTZ '{run_date} 00:00:00+00'"
    )
    return _build_subquery(
        sources_sql.replace("$run_date", f"DATE '{run_date}'"), name, run_date
    )


def _build_subquery(sources_sql: str, name: str, run_date: date) -> str:
    return f"({sources_sql} SELECT * FROM ({build_standalone_query(f'FROM {name}', run_date)}))"
