"""Boundary tests for loan segments and risk bands."""

from datetime import date

from tallybook import LoanBook, Sources
from tallybook.plans.dimension import (
    build_loan_dimension,
    loan_risk_bands,
    loan_segments,
)
from tests.books import BookBuilder
from tests.expected import ByLoan

# (source type, bank, primary score, fallback score, application status, expected segment)
RISK_CASES = [
    ("Low", "Core", 521, None, None, 1),
    ("Low", "Core", 520, None, None, 2),
    ("Low", "Core", 0, 416, None, 3),
    ("Low", "Core", 345, None, None, 6),
    ("Low", "Partner", 349, None, None, 7),
    ("Low", "Partner", 350, None, None, 6),
    ("Low", None, 359, None, None, 7),
    ("Low", "Core", 329, 600, "LOAN APPROVED", 999),
    ("Reloan", None, 250, None, None, 4),
    ("Reloan", None, 249, None, "LOAN APPROVED", 999),
    ("Refinance", None, None, None, "LOAN APPROVED", 4),
    (None, "Core", 600, None, None, 999),
]


def test_risk_bands(spark, tmp_path):
    book = BookBuilder()
    for bank in ("Core", "Partner"):
        book.add(
            "loan_lookup", lookup_id=bank, lookup_kind="product", originating_bank=bank
        )
    for index, (source_type, bank, score, fallback_score, status, _) in enumerate(
        RISK_CASES
    ):
        book.loan(str(index), app_id=str(index), product_id=bank)
        scores = {"total_score": score, "bcs_score": fallback_score}
        book.add(
            "loan_application",
            app_id=str(index),
            source_type=source_type,
            app_status=status,
            **scores
        )
    bands = ByLoan(loan_risk_bands(spark, book.write(tmp_path)))
    assert [
        bands(str(index), "app_risk_segment") for index in range(len(RISK_CASES))
    ] == [[case[-1:]] for case in RISK_CASES]


def test_balance_sheet_type_uses_partner_bank_setting(spark, tmp_path):
    book = BookBuilder()
    book.add(
        "loan_lookup",
        lookup_id="P",
        lookup_kind="product",
        originating_bank="O'Made \\ Up",
    )
    cases = {
        "yes": ("TX", "2022-04-19"),
        "early": ("TX", "2022-04-18"),
        "state": ("NE", "2023-01-01"),
        "null": (None, "2023-01-01"),
    }
    for loan_id, (state, created_date) in cases.items():
        book.loan(loan_id, created_date, product_id="P", originating_state=state)
    segments_df = loan_segments(
        spark,
        LoanBook(Sources(spark, book.write(tmp_path)), partner_bank="O'Made \\ Up"),
    )
    assert [row.loan_id for row in segments_df.collect() if row.bs_type == "TRS"] == [
        "yes"
    ]


def test_lookback_window_is_relative_to_run_date(spark, tmp_path):
    book = BookBuilder()
    book.loan("out", "2019-02-27")
    book.loan("in", "2019-02-28")
    loans_df = build_loan_dimension(
        spark, book.write(tmp_path), run_date=date(2024, 2, 29)
    )
    assert [row.loan_id for row in loans_df.collect()] == ["in"]
