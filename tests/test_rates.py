"""Bonus from department rates: hand-computed bonuses, rounding examples and table checks."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from centwise.functions.numeric import round_significant_cents
from centwise.sources.tables import EMPLOYEES_SCHEMA, RATES_SCHEMA, read_table

# Staff, pay and rates made up for the test: a half cent, odd cents, a pay that was taken back, a department without a rate.
EMPLOYEES = [
    (11, "Ilse Marok", "harbour", 41250.00),
    (12, "Tavi Brenn", "archive", 38400.00),
    (13, "Noor Aldane", "kitchen", 29900.50),
    (14, "Runa Telk", "laboratory", 88120.00),
    (15, "Osei Varga", "archive", -150.00),
    (16, "Mira Solvay", "garden", 33333.33),
]
RATES = [
    ("default", Decimal("0.80")),
    ("archive", Decimal("3.50")),
    ("harbour", Decimal("7.25")),
    ("kitchen", Decimal("4.00")),
    ("laboratory", Decimal("12.75")),
]


@pytest.fixture()
def staff(spark):
    return spark.createDataFrame(EMPLOYEES, EMPLOYEES_SCHEMA), spark.createDataFrame(RATES, RATES_SCHEMA)


def bonuses(df):
    return [row.bonus for row in df.orderBy("emp_id").collect()]


def test_significant_digit_examples(spark):
    cents = spark.createDataFrame([(876543,), (37,), (0,), (125000,), (-62500,), (5,), (None,)], "c bigint")
    got = [row.s for row in cents.select(round_significant_cents(F.col("c"), 2).alias("s")).collect()]
    assert got == [880000, 37, 0, 120000, -62000, 5, None]


def test_significant_digits_match_decimal_context(spark):
    import random
    from decimal import ROUND_HALF_EVEN, Context

    rng = random.Random(5)
    cents = [0, 5, -5, 99, 125, 135, -125, 99_500, 999_999, 10**15, -(10**15) + 1]
    cents += [rng.randint(-10**12, 10**12) for _ in range(300)] + [rng.randint(-10**4, 10**4) for _ in range(300)]
    df = spark.createDataFrame([(c,) for c in cents], "c bigint")
    got = [r.s for r in df.select(round_significant_cents(F.col("c"), 2).alias("s")).collect()]
    two_digits = Context(prec=2, rounding=ROUND_HALF_EVEN)
    want = [int(two_digits.create_decimal(c)) for c in cents]
    assert got == want
