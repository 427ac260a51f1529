"""The finance calendar, collapsed into a few date ranges to avoid joining loans to the calendar table."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from hashlib import sha256
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame

from tallybook.functions.dates import date_literal
from tallybook.functions.frames import case_when

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Span:
    """A contiguous, inclusive date range with a single ``days_in_year`` value."""

    first: date
    last: date
    days_in_year: int
    days_before: int


@dataclass(frozen=True)
class Calendar:
    """The dates covered by a run. Dates missing from the calendar table are also excluded from the loan roll.

    String date arguments and string results, except `digest`, are SQL expressions.
    """

    spans: tuple[Span, ...]

    @classmethod
    def of_table(cls, calendar: DataFrame) -> Self:
        """Collect the calendar table. With one row per date, it has a few thousand rows at any portfolio size."""
        return cls.of_days(
            calendar.selectExpr("calendar_date", "days_in_year").collect()
        )

    @classmethod
    def of_days(cls, days: Iterable[tuple[date, int]]) -> Self:
        """Merge distinct ``(day, days_in_year)`` pairs into contiguous spans."""
        spans: list[Span] = []
        for index, (day, days_in_year) in enumerate(sorted(days)):
            if (
                spans
                and spans[-1].last + ONE_DAY == day
                and spans[-1].days_in_year == days_in_year
            ):
                spans[-1] = replace(spans[-1], last=day)
            else:
                spans.append(Span(day, day, days_in_year, index))
        return cls(tuple(spans))

    def before(self, cutoff: date) -> Self:
        """Return a calendar containing only the dates strictly before ``cutoff``."""
        earlier_spans = (span for span in self.spans if span.first < cutoff)
        return type(self)(
            tuple(
                replace(span, last=min(span.last, cutoff - ONE_DAY))
                for span in earlier_spans
            )
        )

    @property
    def last_day(self) -> str:
        """The last day covered, normally the day before the run date."""
        return date_literal(self.spans[-1].last if self.spans else None)

    @property
    def digest(self) -> str:
        """A deterministic hash of the calendar's dates and year lengths."""
        return sha256(
            " ".join(
                f"{span.first} {span.last} {span.days_in_year}" for span in self.spans
            ).encode()
        ).hexdigest()

    @property
    def breaks(self) -> list[str]:
        """The start dates of all spans and of the gaps between them."""
        boundaries = {span.first for span in self.spans} | {
            span.last + ONE_DAY for span in self.spans[:-1]
        }
        return [date_literal(day) for day in sorted(boundaries)]

    def contains(self, day: str) -> str:
        """Return a SQL predicate that checks whether ``day`` is in the calendar."""
        if self._is_unbroken:
            return f"({day} >= {date_literal(self.spans[0].first)} AND {day} <= {self.last_day})"
        return self._by_span(
            day, lambda span: f"{day} >= {date_literal(span.first)}", "false"
        )

    def on_or_after(self, day: str) -> str:
        """Return SQL for the first covered date on or after ``day``, or null if there is none."""
        return self._by_span(
            day,
            lambda span: f"greatest({day}, {date_literal(span.first)})",
            date_literal(None),
        )

    def days_in_year(self, day: str) -> str:
        """Return SQL for the year length of ``day``, which must be in the calendar."""
        return self._by_span(day, lambda span: str(span.days_in_year), "int(NULL)")

    def position(self, day: str, start: str) -> str:
        """Return SQL for the 1-based position of a covered ``day`` from ``start``, counting only covered dates."""
        if self._is_unbroken:
            return f"(datediff({day}, {start}) + 1)"
        return f"({self._ordinal(day)} - {self._ordinal(start)} + 1)"

    @property
    def _is_unbroken(self) -> bool:
        return bool(self.spans) and all(
            span.last + ONE_DAY == next_span.first
            for span, next_span in pairwise(self.spans)
        )

    def _ordinal(self, day: str) -> str:
        return self._by_span(
            day,
            lambda span: f"{span.days_before} + datediff({day}, {date_literal(span.first)})",
            "int(NULL)",
        )

    def _by_span(
        self, day: str, span_expr: Callable[[Span], str], otherwise: str
    ) -> str:
        """Build a CASE expression that evaluates ``span_expr`` for the first span ending on or after ``day``."""
        return case_when(
            (
                (f"{day} <= {date_literal(span.last)}", span_expr(span))
                for span in self.spans
            ),
            otherwise,
        )
