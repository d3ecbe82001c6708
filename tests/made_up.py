"""Input tables for tests. All names, amounts and malformed records are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.ingest import complaints as complaint_files
from tallyhouse.ingest import payments as payment_files
from tallyhouse.schemas import IN_SCOPE_PRODUCTS, PAYMENT_VALUES, PAYMENTS
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.warehouse.transform import prepare_for_analysis

# Covers whitespace padding, case, NFC and NFD forms of one letter, and characters that sort differently in UTF-16.
EDGE_CASE_NAMES = [
    "",
    " ",
    "C1 ",
    "c1",
    "C\u00e9",
    "Ce\u0301",
    "\uff21",
    "\U0001f600",
    'C"1,2',
    "C" + "9" * 550,
]
TYPES = (
    ["TRANSFER"] * 5
    + ["CASH_OUT"] * 5
    + ["PAYMENT"] * 3
    + ["CASH_IN", "transfer", "TRANSFER ", ""]
)
AMOUNTS = [
    0.0,
    0.0,
    5.0,
    9.99,
    10.0,
    100.0,
    100_000.0,
    100_000.01,
    250_000.0,
    250_000.0,
    -1.0,
    -0.5,
    -30.0,
]
EDGE_CASE_NUMBERS = [
    *(
        "",
        "N/A",
        "None",
        " N/A",
        " 7 ",
        "+7",
        "-0",
        "7.",
        ".5",
        "1.0",
        "1e3",
        "1E-2",
        "1e999",
        "2147483648",
    ),
    *("NaN", "Infinity", "7d", "0x1p3", "1_000", "1,5", "\t7", "7\n", " ", ".", "٧"),
]
EDGE_CASE_DATES = [
    "2020-02-30",
    "2020-2-3",
    "2020",
    "03/04/2020",
    "2020-01-01T10",
    " 2020-01-01",
    "N/A",
]
DATES_WITH_A_GAP = [
    date(2019, 1, 1) + timedelta(day) for day in range(1100) if not 450 <= day < 500
]


def frame(spark, rows, schema):
    """Create a DataFrame from tuples or dicts via Arrow, without using Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_payment(payment_id, **overrides):
    """Return a valid transfer with consistent balances, with ``overrides`` applied on top."""
    defaults = dict(
        zip(
            PAYMENT_VALUES.names,
            (1, "TRANSFER", 10.0, "C1", 50.0, 40.0, "C2", 0.0, 10.0, 0, 0),
        )
    )
    return {"payment_id": payment_id, **defaults, **overrides}


def make_analysis_df(spark, rows):
    """Create a DataFrame with the analysis input schema from staged payment rows."""
    return prepare_for_analysis(frame(spark, rows, PAYMENTS))


def csv_line(fields, quote_all=False):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def records(file_name, lines, first=1):
    return [
        (file_name, record_number, line)
        for record_number, line in enumerate(lines, start=first)
    ]


def make_payment_file_records(
    file_name, count, amount=5.0, amount_header="amount", step=1
):
    """Return the CSV records for a file of valid payments, each with its own pair of accounts."""
    header = [
        amount_header if name == "amount" else name
        for name in payment_files.REQUIRED_HEADER
    ]
    rows = (
        [
            step,
            "TRANSFER",
            amount,
            f"{file_name}{n}",
            9,
            0,
            f"{n}{file_name}",
            0,
            0,
            n % 2,
            0,
        ]
        for n in range(count)
    )
    return records(file_name, map(csv_line, [header, *rows]))


def write_parquet_file(output_dir, table, rows, part):
    path = Path(output_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table]), path / f"part-{part}.parquet")


def write_csv_files(output_dir, file_records):
    """Write records to CSV files. A file without record 1 gets an empty first line."""
    output_dir.mkdir(parents=True, exist_ok=True)
    lines_by_file = {}
    for file_name, record_number, text in file_records:
        lines_by_file.setdefault(file_name, {1: ""})[record_number] = text
    for file_name, lines in lines_by_file.items():
        ascii_name = file_name.encode("ascii", "ignore").decode()
        (output_dir / ascii_name).write_bytes(
            "".join(f"{text}\n" for _, text in sorted(lines.items())).encode()
        )


def split(table, rows, num_partitions):
    """Split rows round-robin into ``num_partitions`` lists, keeping each source CSV file's records together."""
    if not table.endswith("_csv"):
        return [rows[part::num_partitions] for part in range(num_partitions)]
    file_names = sorted({row[0] for row in rows})
    return [
        [row for row in rows if row[0] in file_names[part::num_partitions]]
        for part in range(num_partitions)
    ]


def write_tables(output_dir, tables, files=1):
    for table, rows in tables.items():
        for part, partition_rows in enumerate(split(table, rows, files)):
            write_parquet_file(output_dir, table, partition_rows, part)
    return str(output_dir)


def make_edge_case_tables(seed=7):
    """Generate all input tables with nulls, ties, duplicates, boundary values and hot keys on a third of the rows."""
    rng = random.Random(seed)
    complaints = [_random_complaint(rng, complaint_id) for complaint_id in range(2500)]
    updates = [
        (
            update_id,
            datetime(2025, 1, rng.randint(1, 3)),
            *_random_complaint(rng, _skewed_choice(rng, 5, range(2400, 2560))),
        )
        for update_id in range(400)
    ]
    return {
        "payments": _random_payments(rng),
        "payment_csv": _random_deliveries(
            rng, payment_files.REQUIRED_HEADER, _random_payment_fields
        ),
        "complaint_csv": _random_deliveries(
            rng, complaint_files.REQUIRED_HEADER, _random_complaint_fields
        ),
        "complaints": complaints + complaints[:100] + complaints[:1] * 1200,
        "complaint_updates": updates + updates[:31],
        "macro_observations": _random_observations(rng),
        **_random_warehouse_tables(rng),
    }


def _to_arrow_table(rows, schema):
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _skewed_choice(chance, hot_value, other_values):
    return hot_value if chance.random() < 1 / 3 else chance.choice(other_values)


def _with_nulls(chance, values, null_rate=0.02):
    return tuple(None if chance.random() < null_rate else value for value in values)


def _random_account_name(chance):
    return _skewed_choice(chance, "C1", EDGE_CASE_NAMES + [f"C{i}" for i in range(400)])


def _random_payment_values(chance):
    amount = (
        chance.choice(AMOUNTS)
        if chance.random() < 0.5
        else round(chance.lognormvariate(8, 2), 2)
    )
    old_balance = chance.choice([0.0, amount, amount + 1, amount + 500.25])
    new_balance = chance.choice([0.0, old_balance - amount, old_balance + amount])
    step = chance.choice(
        [
            chance.randint(1, 60),
            chance.randint(400, 480),
            chance.choice([-30, 0, 168, 169, 720, 721]),
        ]
    )
    labels = (chance.choice([0] * 12 + [1, 2]), chance.choice([0] * 20 + [-1]))
    new_dest_balance = chance.choice([0.0, amount])
    return (
        step,
        chance.choice(TYPES),
        amount,
        _random_account_name(chance),
        old_balance,
        new_balance,
        _random_account_name(chance),
        0.0,
        new_dest_balance,
        *labels,
    )


def _random_payments(chance):
    rows = [_with_nulls(chance, _random_payment_values(chance)) for _ in range(3000)]
    rows += (
        rows[:40]
        + [(30, "PAYMENT", 0.1, "C1", 5.0, 4.9, "C1", None, None, 0, 0)] * 1500
    )
    rows += [
        (step, "CONSTANT", 0.1, "C3", 0.1 * step, 0.0, "C4", 0.0, 0.0, 1, 0)
        for step in range(1, 50)
    ]
    rows += [
        (500, "ALONE", 7.0, "C5", None, None, "C6", None, None, 1, 0),
        (9, "NO AMOUNT", *[None] * 9),
    ]
    chance.shuffle(rows)
    ids = chance.sample(range(5_000_000_000, 5_001_000_000), len(rows) - 3) + [
        -1,
        2**62,
        2**62 + 1,
    ]
    return [(payment_id, *row) for payment_id, row in zip(ids, rows)]


def _random_complaint(chance, complaint_id):
    values = (
        _skewed_choice(chance, date(2021, 3, 9), DATES_WITH_A_GAP),
        chance.choice(
            [*IN_SCOPE_PRODUCTS * 3, "credit card", "Credit card ", "Mortgage"]
        ),
        chance.choice(["Basic", ""]),
        chance.choice(
            [
                "Fees, other",
                'The "rate"',
                " Padded ",
                "",
                "Late",
                "Lost",
                "late",
                "Line\nbreak",
            ]
        ),
        _skewed_choice(chance, "Acme", EDGE_CASE_NAMES),
        "XA",
        chance.choice(["Closed", "Closed, with relief"]),
    )
    return (complaint_id, *_with_nulls(chance, values, 0.05))


def _random_payment_fields(chance):
    return [
        chance.choice(EDGE_CASE_NUMBERS) if chance.random() < 0.06 else str(value)
        for value in _random_payment_values(chance)
    ]


def _random_complaint_fields(chance):
    fields = [
        "" if value is None else str(value)
        for value in _random_complaint(chance, chance.randint(1, 2000))
    ]
    if chance.random() < 0.1:
        fields[0] = chance.choice(
            [*EDGE_CASE_NUMBERS, "9223372036854775807", "9223372036854775808"]
        )
    if chance.random() < 0.1:
        fields[1] = chance.choice(EDGE_CASE_DATES)
    return fields


def _random_deliveries(chance, required_columns, make_fields):
    def generate_lines(header, count):
        yield csv_line(header, quote_all=len(header) > len(required_columns))
        for _ in range(count):
            row = dict(zip(required_columns, make_fields(chance)))
            fields = [
                row.get(name, chance.choice(["", 'said "no",\nthen\\', "a\r\nb"]))
                for name in header
            ]
            fields = chance.choice(
                [fields] * 30 + [fields[:-1], [*fields, ""], header, [], [" "]]
            )
            yield from [csv_line(fields, chance.random() < 0.2)] * chance.choice(
                [1] * 9 + [2]
            )

    default_header = list(required_columns)
    return [
        *records("usual.csv", generate_lines(default_header, 900)),
        *records(
            "shuffled é.csv",
            generate_lines(
                chance.sample(
                    [*default_header, "memo, free", default_header[0].upper()],
                    len(default_header) + 2,
                ),
                400,
            ),
        ),
        *records(
            "lacking.csv", generate_lines(default_header[:2] + default_header[4:], 10)
        ),
        *records(
            "miscased.csv",
            generate_lines([*default_header[:-1], default_header[-1].upper()], 10),
        ),
        *records("header_only.csv", generate_lines(default_header, 0)),
        *records("headless.csv", generate_lines(default_header, 10), first=2),
        *records("blank.csv", [""]),
    ]


def _random_observations(chance):
    months = [
        date(year, month, 1) for year in range(2018, 2022) for month in range(1, 13)
    ]
    rows = [
        ("CPIAUCSL", month, 250 + month_index + chance.random())
        for month_index, month in enumerate(months)
    ]
    rows += [
        ("UNRATE", month, chance.choice([3.5, 3.75, 4.0]))
        for month in months
        if month != date(2021, 3, 1)
    ]
    rows += [
        ("DEXUSEU", date(2019, 2, 20) + timedelta(day), 1 + chance.random())
        for day in range(0, 700, 3)
    ]
    rows += [
        ("OTHER", months[0], 1.0),
        ("unrate", months[13], 9.0),
        ("CPIAUCSL", date(2019, 3, 31), 0.0),
    ]
    return [
        (series, day, *_with_nulls(chance, [value], 0.1)) for series, day, value in rows
    ]


def _random_warehouse_tables(chance):
    def make_fact_row(row_index):
        account_keys = (
            _skewed_choice(chance, 1, range(310)),
            _skewed_choice(chance, None, range(310)),
        )
        amount = chance.choice(
            [-1.0, 0.0] + [round(chance.lognormvariate(7, 1), 2)] * 20
        )
        leading_fields = (
            _skewed_choice(chance, 1, [row_index] * 20 + [row_index - 1]),
            chance.randint(1, 52),
            chance.randint(1, 6),
            amount,
        )
        return _with_nulls(
            chance,
            (
                *leading_fields,
                *account_keys,
                chance.random() < 0.1,
                False,
                1.0,
                2.0,
                3.0,
                4.0,
            ),
        )

    accounts = [(account_key, f"C{300 - account_key}") for account_key in range(300)]
    return {
        "wh_facts": [make_fact_row(row_index) for row_index in range(4000)],
        "wh_accounts": accounts
        + accounts[:5]
        + [(None, "C350"), (None, None), (900, None), (800, "C1"), (7, "")],
        "wh_types": [(1, "TRANSFER")] * 2
        + [(2, "CASH_OUT"), (3, "CASH_OUT"), (3, ""), (None, "PAYMENT"), (5, None)],
        "wh_steps": [(step,) for step in [*range(1, 51), 3, None]],
    }
