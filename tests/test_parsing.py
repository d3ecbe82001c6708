import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType

from tallyhouse.functions.parsing import convert, field_text, split_fields, unescape
from tests.made_up import csv_line, frame


def apply(spark, column_fn, texts):
    df = frame(spark, list(enumerate(texts)), "position int, text string")
    return [
        value
        for _, value in sorted(
            df.select("position", column_fn(F.col("text"))).collect()
        )
    ]


def fields(record):
    return F.transform(split_fields(record), unescape)


def test_fields_round_trip_through_csv_module(spark):
    rng = random.Random(1)
    rows = [
        [
            "".join(rng.choices('a,"\n\r\\ é\U0001f600', k=rng.randint(0, 5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(2000)
    ]
    assert (
        apply(spark, fields, [csv_line(row, rng.random() < 0.3) for row in rows])
        == rows
    )


def test_quotes_in_unquoted_field_are_preserved(spark):
    actual = apply(
        spark, fields, ['a""b,"c""d",e"f"",,"g,""",h"', '12" pipe,"a"', '"",x""']
    )
    assert actual == [
        ['a""b', 'c"d', 'e"f""', "", 'g,"', 'h"'],
        ['12" pipe', "a"],
        ["", 'x""'],
    ]


def test_long_quoted_field_is_not_truncated(spark):
    row = ["1", 'said "no", twice\n' * 100_000, "3"]
    assert apply(spark, fields, [csv_line(row)]) == [row]


def test_null_tokens_must_match_exactly(spark):
    texts = ["", '""', "N/A", '"None"', "none", " N/A", '" "']
    actual = apply(spark, lambda record: field_text(split_fields(record)[0]), texts)
    assert actual == [None, None, None, None, "none", " N/A", " "]


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            IntegerType(),
            {" +7 ": 7, "-2147483648": -(2**31), "007": 7},
            ["1.0", "1e3", "2147483648", "\t1", "1\n", "٧"],
        ),
        (LongType(), {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "#1"]),
        (
            DoubleType(),
            {"1.5E3": 1500.0, " -.5": -0.5, "7.": 7.0, "1e308": 1e308, "0.1": 0.1},
            ["NaN", "Infinity", "1e999", "-1e999", "7d", "0x1p3", "1,5", ".", "1e"],
        ),
        (
            DateType(),
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020", "2020-2-3", "2020-01-01 x", "0000-01-01"],
        ),
    ],
)
def test_conversions_are_strict(spark, data_type, readable, unreadable):
    converted = apply(
        spark, lambda text: convert(text, data_type), [*readable, *unreadable]
    )
    assert converted == [*readable.values(), *[None] * len(unreadable)]
