"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from silverline.functions.amounts import is_inconsistent_amount, repair_amount, repair_price, repair_price_whole
from silverline.functions.dates import int_to_date, is_malformed_int_date
from silverline.functions.fields import coerced_columns, line_warnings, split_fields
from silverline.functions.text import GENDER, category_key, decode, is_padded, product_key, trim_spaces
from silverline.operators.cleanse import clean_sales
from silverline.schemas import BRONZE

# sales, quantity, price -> silver sales, silver price, flagged by the consistency check
AMOUNT_CASES = [
    ((20, 2, 10), (20, 10, False)),
    ((None, 2, 10), (20, 10, True)),
    ((-20, 2, 10), (20, 10, True)),
    ((25, 2, 10), (20, 10, True)),
    ((0, 2, -10), (20, 10, True)),
    ((25, 2, -10), (25, 10, True)),
    ((20, 2, None), (20, 10, True)),
    ((5, 2, 0), (5, 3, True)),
    ((-5, 2, 0), (0, -3, True)),
    ((20, 0, 0), (20, None, True)),
    ((None, 2, None), (None, None, True)),
    ((0, -2, 10), (-20, 10, True)),
    ((20, None, 10), (20, 10, True)),
]


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_amount_repairs(spark):
    df = _rows(spark, [a for a, _ in AMOUNT_CASES], "s int, q int, p int")
    got = df.select(
        "s", "q", "p",
        repair_amount("s", "q", "p").alias("amount"),
        repair_price_whole("s", "q", "p").alias("price"),
        is_inconsistent_amount("s", "q", "p").alias("flag"),
    ).collect()
    by_input = {(r.s, r.q, r.p): (r.amount, r.price, bool(r.flag)) for r in got}
    for raw, want in AMOUNT_CASES:
        assert by_input[raw] == want, raw


def test_derived_price_keeps_four_places(spark):
    df = _rows(spark, [(5, 2, 0), (10, 3, None), (-5, 2, 0)], "s int, q int, p int")
    got = [r[0] for r in df.select(repair_price("s", "q", "p")).collect()]
    assert got == [Decimal("2.5000"), Decimal("3.3333"), Decimal("-2.5000")]


def test_amounts_do_not_overflow(spark):
    big = 2**31 - 1
    df = _rows(spark, [(None, big, -big)], "s int, q int, p int")
    assert df.select(repair_amount("s", "q", "p")).first()[0] == big * big


def test_clean_sales_fails_on_amount_too_large_for_int(spark):
    big = 2**31 - 1
    row = ("SO1", "K", 1, 20240101, 20240102, 20240103, None, big, big)
    df = spark.createDataFrame([row], BRONZE["crm_sales_details"])
    try:
        clean_sales(df).collect()
    except Exception as err:
        assert "overflow" in str(err).lower() or "CAST" in str(err)
    else:
        raise AssertionError("an amount beyond the integer range must fail the load")


# raw, silver date, flagged by the date check
DATE_CASES = [
    (20240229, dt.date(2024, 2, 29), False),
    (0, None, True),
    (2023011, None, True),
    (202301011, None, True),
    (-2020101, None, True),
    (20230230, None, False),
    (None, None, False),
]


def test_int_dates(spark):
    df = _rows(spark, [(c[0],) for c in DATE_CASES], "d int")
    got = df.select("d", int_to_date("d").alias("date"), is_malformed_int_date("d").alias("flag")).collect()
    by_raw = {r.d: (r.date, bool(r.flag)) for r in got}
    for raw, date, flag in DATE_CASES:
        assert by_raw[raw] == (date, flag), raw


def test_gender_decoding(spark):
    # Raw codes as the source system writes them, carriage return included.
    codes = ["F", " f ", "", None, "X", "Male", "M\r", "M", " m"]
    df = _rows(spark, [(c,) for c in codes], "g string")
    got = [r[0] for r in df.select(decode("g", GENDER)).collect()]
    assert got == ["Female", "Female", "N/A", "N/A", "N/A", "N/A", "N/A", "Male", "Male"]


def test_trim_removes_only_spaces(spark):
    df = _rows(spark, [("  a b  ",), ("\ta\r",), (" x ",), (None,), ("",)], "t string")
    got = df.select(trim_spaces("t").alias("t"), is_padded("t").alias("p")).collect()
    assert [r.t for r in got] == ["a b", "\ta\r", " x", None, ""]
    assert [r.p for r in got] == [True, False, True, None, False]


def test_product_key_parts(spark):
    keys = ["AA-BB-X-1", "CC-DD-X-1", "AA-B", "AB", None]
    df = _rows(spark, [(k,) for k in keys], "k string")
    got = df.select(category_key("k").alias("c"), product_key("k").alias("p")).collect()
    assert [(r.c, r.p) for r in got] == [
        ("AA_BB", "X-1"), ("CC_DD", "X-1"), ("AA_B", ""), ("AB", ""), (None, None)
    ]


def test_field_coercion(spark):
    schema = BRONZE["erp_cust_az12"]  # string, date, string
    lines = [
        "CU1, a ,1990-01-02\r",
        ",,",
        "\\N,\\N,\\N",
        'x,"q,0000-00-00',
        "CU2,1990-02-30,F,extra",
        "CU3",
    ]
    df = _rows(spark, [(line,) for line in lines], "line string")
    fields = split_fields("line")
    got = [tuple(r) for r in df.select(*coerced_columns(fields, schema)).collect()]
    assert got == [
        ("CU1", None, "1990-01-02"),
        ("", None, ""),
        (None, None, None),
        ("x", None, "0000-00-00"),
        ("CU2", None, "F"),
        ("CU3", None, ""),
    ]


def test_numeric_coercion(spark):
    schema = BRONZE["crm_prd_info"]  # bigint, string, string, int, string, date, date
    lines = ["7,K, a ,12x,R ,2025-01-02,", ",,,,,,", "99999999999,K,n,-3,M,2025/01/02,2025-02-30"]
    df = _rows(spark, [(line,) for line in lines], "line string")
    got = [tuple(r) for r in df.select(*coerced_columns(split_fields("line"), schema)).collect()]
    assert got == [
        (7, "K", " a ", 0, "R ", dt.date(2025, 1, 2), None),
        (0, "", "", 0, "", None, None),
        (0, "K", "n", -3, "M", None, None),
    ]


def test_line_warnings_name_each_altered_field(spark):
    schema = BRONZE["erp_loc_a101"]  # cid string, cntry string
    long_name = "x" * 51
    lines = ["CU1,DE", f"CU2,{long_name}", "CU3", "CU4,Germany,extra,more"]
    df = _rows(spark, [(line,) for line in lines], "line string")
    got = df.select("line", F.explode(line_warnings(split_fields("line"), schema)).alias("w")).select(
        "line", "w.field_no", "w.column_name", "w.reason", "w.raw_value"
    ).collect()
    assert sorted((r.line[:3], r.field_no, r.column_name, r.reason, r.raw_value) for r in got) == [
        ("CU2", 2, "cntry", "too_long", long_name),
        ("CU3", 2, "cntry", "missing_field", None),
        ("CU4", 3, None, "extra_fields", "extra,more"),
    ]
