"""Small loan books for tests. All loans, names, amounts and malformed strings are synthetic."""

import random
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallybook.mart import change_log
from tallybook.sources.schemas import SOURCE_SCHEMAS

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "DECIMAL(18,2)": pa.decimal128(18, 2),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
}
SHORTHAND_PARSERS = {
    "DATE": lambda value: date.fromisoformat(str(value)),
    "TIMESTAMP": lambda value: datetime.fromisoformat(str(value)).replace(tzinfo=UTC),
    "DECIMAL(18,2)": lambda value: Decimal(str(value)),
}
LATEST_SNAPSHOT = "2024-06-30"


def get_column_types(table: str) -> dict[str, str]:
    tokens = SOURCE_SCHEMAS[table].split()
    return {
        name: data_type.rstrip(",")
        for name, data_type in zip(tokens[::2], tokens[1::2])
    }


class BookBuilder:
    """Builds source tables row by row. Dates, timestamps and amounts may be strings; omitted columns are null."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self.ids = count(1)
        for offset in range((date(2026, 1, 1) - date(2019, 1, 1)).days):
            day = date(2019, 1, 1) + timedelta(offset)
            self.add(
                "calendar",
                calendar_date=day,
                calendar_year=day.year,
                days_in_year=365 + (day.year % 4 == 0),
            )

    def add(self, table: str, **values) -> dict:
        column_types = get_column_types(table)
        assert set(values) <= set(column_types), values
        first_column = next(iter(column_types))
        if column_types[first_column] == "BIGINT":
            values.setdefault(first_column, next(self.ids))
        row = {
            name: (
                SHORTHAND_PARSERS[column_types[name]](value)
                if value is not None and column_types[name] in SHORTHAND_PARSERS
                else value
            )
            for name, value in values.items()
        }
        self.rows[table].append(row)
        return row

    def loan(
        self,
        loan_id,
        funded_date="2024-06-01",
        amount=1000,
        rate=36.6,
        closed=None,
        **values,
    ) -> None:
        """Add a loan that is disbursed and starts accruing on ``funded_date``. In 2024, 36.6% is 0.1% per day."""
        defaults = {
            "loan_name": f"LN-{loan_id}",
            "delinquency_status": "CURRENT",
            "accrual_start_date": funded_date,
            "created_date": funded_date,
            "loan_amount": amount,
            "contractual_interest_rate": rate,
        }
        self.add("loan_account", loan_id=loan_id, **defaults | values)
        self.add(
            "snapshot_loan_account",
            loan_id=loan_id,
            snapshot_dt=LATEST_SNAPSHOT,
            closed_date=closed,
        )
        self.payout(loan_id, funded_date, amount)

    def payout(self, loan_id, day, amount, **values) -> dict:
        defaults = {
            "financed_amt": amount,
            "cleared": True,
            "reversed": False,
            "createddate": day,
        }
        return self.add(
            "disbursal_transaction",
            loan_id=loan_id,
            disbursal_date=day,
            disbursed_amt=amount,
            **defaults | values,
        )

    def payment(self, loan_id, day, principal, interest=0, **values) -> dict:
        defaults = {
            "transaction_date": day,
            "reversed": False,
            "recovery": False,
            "createddate": day,
            "modified_ts": day,
        }
        return self.add(
            "payment_transaction",
            loan_id=loan_id,
            principal=principal,
            interest=interest,
            **defaults | values,
        )

    def other(self, loan_id, day, txn_type, **values) -> dict:
        defaults = {"reversed": False, "createddate": day, "modified_ts": day}
        return self.add(
            "other_transaction",
            loan_id=loan_id,
            txn_date=day,
            txn_type=txn_type,
            **defaults | values,
        )

    def edit(
        self, loan_id, edited_at, field, new_value, old_value=None, **values
    ) -> dict:
        return self.add(
            "account_history",
            loan_id=loan_id,
            createddate=edited_at,
            field=field,
            oldvalue=old_value,
            newvalue=new_value,
            **values,
        )

    def rate_edit(self, loan_id, edited_at, old_rate, new_rate) -> dict:
        return self.edit(
            loan_id, edited_at, change_log.RATE_FIELD, str(new_rate), str(old_rate)
        )

    def due(self, loan_id, day, amount, created="2024-01-01") -> dict:
        return self.add(
            "repayment_schedule",
            loan_id=loan_id,
            due_date=day,
            total_installment=amount,
            createddate=created,
        )

    def table(self, name: str) -> pa.Table:
        schema = pa.schema(
            {
                column: ARROW_TYPES[data_type]
                for column, data_type in get_column_types(name).items()
            }
        )
        return pa.Table.from_pylist(self.rows[name], schema)

    def write(self, folder: Path) -> str:
        """Write each table as a single Parquet file."""
        folder.mkdir(exist_ok=True)
        for name in SOURCE_SCHEMAS:
            pq.write_table(self.table(name), folder / f"{name}.parquet")
        return str(folder)


def generate_messy_book(
    seed: int, loans: int = 160, calendar_gaps: bool = False
) -> BookBuilder:
    """Generate a random book from low-cardinality values, so ties, nulls, duplicates and conflicts are common."""
    rng = random.Random(seed)
    book = BookBuilder()
    book.ids = iter(rng.sample(range(-(2**22), 2**22), loans * 100))
    if calendar_gaps:
        book.rows["calendar"] = [
            row
            for row in book.rows["calendar"]
            if rng.random() > _gap_probability(row["calendar_date"])
        ]
    _add_messy_parties(book, rng, loans)
    for loan_index in range(loans):
        _add_messy_loan(book, rng, loan_index, loans)
    for table, rows in book.rows.items():
        if next(iter(get_column_types(table).values())) == "BIGINT":
            rows.extend(rng.choices(rows, k=len(rows) // 10))
        rng.shuffle(rows)
    return book


def _gap_probability(day: date) -> float:
    return 0.08 if date(2024, 4, 15) <= day < date(2024, 6, 30) else 0


def _add_messy_parties(book: BookBuilder, rng: random.Random, loan_count: int) -> None:
    banks = ["Core", "Quillmere Bank", "quillmere bank", None]
    for index, (bank, name) in enumerate(
        zip(banks, ["Refinance", "Search", "An Office With A Very Long Name", None])
    ):
        book.add(
            "loan_lookup",
            lookup_id=f"K{index}",
            lookup_kind="product",
            lookup_name=name,
            originating_bank=bank,
        )
    scores = [
        None,
        -1,
        0,
        249,
        250,
        329,
        330,
        344,
        345,
        349,
        350,
        351,
        360,
        377,
        397,
        416,
        472,
        520,
        521,
    ]
    for index in range(loan_count):
        customer_ids = [
            None,
            "",
            *(
                f"CU{rng.randrange(loan_count):010d}{suffix}"
                for suffix in ("", "", "", "", "-x")
            ),
        ]
        book.add(
            "contact",
            contact_id=f"C{index}",
            customer_id=rng.choice(customer_ids),
            ambassador_id=rng.choice(customer_ids),
        )
        book.add(
            "loan_application",
            app_id=f"A{index}",
            contact_id=rng.choice(
                [None, *[f"C{rng.randrange(loan_count + 5) // 2}"] * 5]
            ),
            source_type=rng.choice(["Low", "Low", "Reloan", "Refinance", "low", None]),
            advertising_method=rng.choice(["K0", "K1", "K3", "K9", None]),
            type_formula=rng.choice(["New", "New", "Reloan", "Refinance", "new", None]),
            app_status=rng.choice(["LOAN APPROVED", "DECLINED", None]),
            total_score=rng.choice(scores),
            bcs_score=rng.choice(scores),
        )


def _add_messy_loan(
    book: BookBuilder, rng: random.Random, loan_index: int, loan_count: int
) -> None:
    origination_date = date.fromisoformat(
        rng.choice(
            [
                "2019-06-20",
                "2020-12-15",
                "2022-04-10",
                "2023-02-01",
                *["2024-04-20", "2024-05-20", "2024-06-10"] * 4,
            ]
        )
    )
    span_days = rng.choice([4, 12, 30])

    def or_null(value, probability=0.06):
        return None if rng.random() < probability else value

    def random_date():
        return origination_date + timedelta(rng.randint(-1, span_days))

    def random_timestamp():
        entry_date = random_date() + timedelta(rng.choice([0, 0, 0, 30]))
        return f"{entry_date} {rng.choice(['00:00', '00:30', '01:00:00.000001', '05:30', '23:59'])}"

    def random_amount():
        return or_null(
            rng.choice(
                [
                    "0",
                    "0",
                    "0.01",
                    "0.02",
                    "-5",
                    "5",
                    "49.97",
                    "49.98",
                    "50",
                    "50",
                    "100",
                    "200",
                ]
            )
        )

    def random_flag(probability):
        return or_null(rng.random() < probability)

    loan_id = f"L{loan_index}"
    app_id = or_null(f"A{rng.randrange(loan_count + 5)}")
    if rng.random() < 0.95:
        book.add(
            "loan_account",
            loan_id=loan_id,
            loan_name=f"LN-{loan_index - loan_index % rng.choice([1, 1, 2]):09d}",
            app_id=app_id,
            bank_partner_name=rng.choice(
                [
                    None,
                    "",
                    "A Partner Bank With A Long Name",
                    "A Partner Bank With A Long Nose",
                ]
            ),
            branch_id=or_null(f"K{rng.randrange(5)}"),
            product_id=or_null(f"K{rng.randrange(5)}"),
            contract_type=rng.choice(["New", "New", "Refinance", "Refinanced", None]),
            legal_entity=rng.choice([None, "", "Crédito 日月"]),
            originating_state=rng.choice(["NE", "NEB", "TX", "ne", None]),
            delinquency_status=rng.choice(
                [*["CURRENT"] * 15, "CANCELED", "CANCELED ", None]
            ),
            payment_frequency=rng.choice(["MONTHLY", "Monthly", None]),
            accrual_start_date=or_null(rng.choice([origination_date, random_date()])),
            created_date=random_date(),
            purchase_date=or_null(random_date(), 0.4),
            loan_amount=random_amount(),
            contractual_interest_rate=or_null(
                rng.choice([0.0, 36.5, 36.5, 59.0, 18.25005, -1.0])
            ),
            retention_percentage=or_null(5.0, 0.3),
        )
    closed_date = or_null(random_date(), 0.4)
    for snapshot_dt in ("2024-04-30", "2024-05-31", "2024-06-29", LATEST_SNAPSHOT):
        if rng.random() < 0.9:
            state = {
                "closed_date": or_null(closed_date),
                "interest_rate": or_null(rng.choice([36.5, 36.5, 10.0])),
            }
            book.add(
                "snapshot_loan_account",
                loan_id=loan_id,
                snapshot_dt=snapshot_dt,
                **state,
            )
    funded_date = rng.choice([origination_date] * 30 + [date(2010, 1, 1)])
    net_of_fee = [200, 193, 150, 201, None][loan_index % 5]
    book.payout(
        loan_id,
        funded_date,
        200,
        financed_amt=net_of_fee,
        cleared=random_flag(0.97),
        createddate=random_timestamp(),
    )

    for _ in range(rng.randint(0, 2)):
        txn_date = or_null(random_date())
        txn_amount = random_amount()
        for _ in range(rng.randint(1, 2)):
            book.payout(
                or_null(loan_id),
                txn_date,
                txn_amount,
                cleared=random_flag(0.9),
                reversed=random_flag(0.1),
                createddate=random_timestamp(),
            )
        for _ in range(rng.randint(0, 3)):
            audit_fields = {
                "reversed": random_flag(0.1),
                "createddate": random_timestamp(),
                "modified_ts": random_timestamp(),
            }
            book.other(
                or_null(loan_id),
                txn_date,
                "PrincipalAdjustment-Add",
                txn_amt=txn_amount,
                **audit_fields,
            )
    for _ in range(rng.randint(0, 10)):
        book.payment(
            or_null(loan_id),
            or_null(random_date()),
            random_amount(),
            rng.choice(["0", random_amount()]),
            reversed=random_flag(0.15),
            recovery=random_flag(0.1),
            refinance_ref=or_null(rng.choice(["", "R"]), 0.88),
            cheque_number=rng.choice(
                [
                    None,
                    "cut",
                    *[f"Refinanced by LN-{rng.randrange(loan_count):09d} ok"] * 4,
                ]
            ),
            createddate=random_timestamp(),
            modified_ts=random_timestamp(),
        )
    for _ in range(rng.randint(0, 4)):
        book.other(
            or_null(loan_id),
            or_null(random_date()),
            rng.choice(
                [
                    "Charge Off",
                    "Reschedule",
                    "Reschedule",
                    "PrincipalAdjustment-Subtract",
                    "charge off",
                    None,
                ]
            ),
            txn_amt=random_amount(),
            charged_off_principal=or_null(random_amount(), 0.75),
            charged_off_interest=or_null(random_amount(), 0.85),
            total_interest_due=random_amount(),
            reversed=random_flag(0.2),
            createddate=random_timestamp(),
            modified_ts=random_timestamp(),
        )
    for _ in range(rng.randint(0, 7)):
        due_date = rng.choice(
            [random_date()] * 20
            + [date(1985, 1, 1), date(2024, 8, 15), date(2024, 9, 15)]
        )
        book.due(
            or_null(loan_id), or_null(due_date), random_amount(), random_timestamp()
        )
        book.add(
            "amortization_schedule",
            app_id=app_id,
            due_date=or_null(due_date),
            isdeleted=random_flag(0.3),
        )

    numeric_strings = [
        "10",
        "10.00",
        " 10 ",
        "20",
        "20",
        "36.5",
        "0",
        "-0",
        "1.005",
        "-2.675",
        "36%",
        "1,250.00",
        "1e3",
        "10\n",
        "",
        None,
    ]
    for _ in range(rng.randint(0, 8)):
        book.edit(
            loan_id,
            random_timestamp(),
            change_log.RATE_FIELD,
            rng.choice(numeric_strings),
            rng.choice(numeric_strings),
        )
    for _ in range(rng.choice([0, 0, 1, 8])):
        field, values = rng.choice(
            [
                (
                    change_log.CHARGE_OFF_DATE_FIELD,
                    [
                        str(random_date()),
                        f" {random_date()} ",
                        "2023-02-30",
                        "2024-6-1",
                        "0000-01-01",
                        None,
                    ],
                ),
                (change_log.CHARGE_OFF_PRINCIPAL_FIELD, numeric_strings),
                (change_log.CHARGE_OFF_INTEREST_FIELD, numeric_strings),
                (change_log.WAIVER_FIELD, numeric_strings),
                (change_log.BANKRUPTCY_FIELD, ["Filed", "Filed", "filed", "Dismissed"]),
                (change_log.RATE_FIELD.lower(), numeric_strings),
            ]
        )
        book.edit(loan_id, random_timestamp(), field, rng.choice(values))
