"""Tests for ingesting payment extracts and upserting into the payment replica."""

from datetime import UTC, datetime

import pytest

from tallybook.jobs import ingest
from tallybook.jobs.mart import Mart
from tallybook.sources.csv_files import CSV_OPTIONS
from tests.books import BookBuilder
from tests.expected import assert_same_rows

# Synthetic strings that CSV readers and writers often corrupt.
EDGE_CASE_TEXTS = [
    *(None, "", " ", "NULL", "\\N", '""', '"', '"a"', 'a"', ",", "\\", 'a\\"b', "a\\"),
    *(
        "\n",
        "a\nb",
        "a\r\nb",
        "\r",
        "a\r",
        "\n\n",
        " a ",
        "\t",
        "#a",
        "\x00",
        "a\x00b",
        "\ufeffa",
    ),
    *("é 日月 🙂", "x" * 20_000),
]


def test_extract_ingestion_preserves_values(spark, tmp_path):
    book = BookBuilder()
    for text in EDGE_CASE_TEXTS:
        overrides = {
            "refinance_ref": text,
            "cheque_number": text,
            "reversed": None,
            "modified_ts": "2024-11-03 06:30:00.000001",
        }
        book.payment(
            "L" if text is None else text,
            "2024-02-29",
            "-9999999999999999.99",
            None,
            **overrides,
        )
    valid_payments = book.table("payment_transaction")
    book.rows["payment_transaction"] *= 2
    book.payment(None, "2024-01-01", 1, payment_id=-1)
    book.payment("L", "2024-01-01", 1, payment_id=-2, transaction_date=None)

    extracts_dir = tmp_path / "extracts"
    spark.createDataFrame(book.table("payment_transaction")).write.options(
        **CSV_OPTIONS
    ).csv(str(extracts_dir / "2024"))
    # Add a synthetic record with a malformed date.
    (extracts_dir / "damaged.csv").write_text(
        ",".join(valid_payments.column_names) + "\n-3,L,someday,1,1,false,false,,,,\n"
    )

    assert_same_rows(
        ingest.land_payments(spark, str(extracts_dir), tmp_path / "mart"),
        valid_payments,
    )
    quarantined = (
        Mart(spark, tmp_path / "mart").table("payments_set_aside").read().collect()
    )
    assert {row.payment_id: row.reason for row in quarantined} == {
        -1: "null_loan",
        -2: "null_date",
        -3: "unreadable",
    }


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_replica_upsert_is_order_independent_and_idempotent(spark, tmp_path, order):
    insert_batch = BookBuilder()
    reversal_batch = BookBuilder()
    insert_batch.payment("L", "2023-12-30", 5, payment_id=1)
    insert_batch.payment(None, "2023-12-31", None, payment_id=2)
    for _ in range(2):
        reversal_batch.payment(
            "L", "2023-12-30", 5, payment_id=1, reversed=True, modified_ts="2024-01-05"
        )

    replica = ingest.get_payment_replica(Mart(spark, tmp_path))
    for index in order:
        dirs_before_upsert = replica.folders()
        ingest.upsert_payments(
            replica,
            spark.createDataFrame(
                (insert_batch, reversal_batch)[index].table("payment_transaction")
            ),
        )
    stored_rows = (
        replica.read()
        .orderBy("payment_id")
        .select("reversed", "modified_ts", "first_seen")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in stored_rows] == [
        (True, datetime(2024, 1, 5, tzinfo=UTC), datetime(2023, 12, 30, tzinfo=UTC)),
        (False, datetime(2023, 12, 31, tzinfo=UTC), datetime(2023, 12, 31, tzinfo=UTC)),
    ]
    assert replica.folders() == dirs_before_upsert
