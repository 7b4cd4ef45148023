"""Random inputs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from silverline.functions.amounts import is_inconsistent_amount, repair_amount, repair_price, repair_price_whole
from silverline.functions.dates import int_to_date, is_malformed_int_date

VALUES = [None, 0, 1, 2, 3, 7, 10, -1, -3, -10, 25, 99, 2**31 - 1, -(2**31)]


def _amount(s, q, p):
    if s is None or s <= 0:
        return None if q is None or p is None else q * abs(p)
    if q is not None and p is not None and q > 0 and p > 0 and s != q * abs(p):
        return q * abs(p)
    return s


def _price(s, q, p):
    if p is None or p == 0:
        if s is None or q is None or q == 0:
            return None
        return (Decimal(s) / Decimal(q)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return Decimal(abs(p)).quantize(Decimal("0.0001"))


def _flag(s, q, p):
    if s is None or q is None or p is None:
        return True
    return s != q * p or s <= 0 or q <= 0 or p <= 0


def test_amount_rules_on_random_triples(spark):
    rng = random.Random(11)
    pick = lambda: rng.choice(VALUES) if rng.random() < 0.5 else rng.randint(-50, 50)
    triples = [(pick(), pick(), pick()) for _ in range(1500)]
    df = spark.createDataFrame(triples, "s int, q int, p int")
    got = df.select(
        "s", "q", "p",
        repair_amount("s", "q", "p").alias("a"),
        repair_price("s", "q", "p").alias("pr"),
        is_inconsistent_amount("s", "q", "p").alias("f"),
    ).collect()
    for r in got:
        assert r.a == _amount(r.s, r.q, r.p), r
        assert r.pr == _price(r.s, r.q, r.p), r
        assert bool(r.f) == _flag(r.s, r.q, r.p), r


def test_whole_price_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2, 0), (-5, 2, 0), (7, 2, 0), (-7, 2, 0), (1, 3, 0), (2, 3, 0)], "s int, q int, p int")
    got = [r[0] for r in df.select(repair_price_whole("s", "q", "p")).collect()]
    assert got == [3, -3, 4, -4, 0, 1]


def _date(v):
    if v is None:
        return None, False
    text = str(v)
    malformed = v <= 0 or len(text) != 8
    if len(text) != 8 or not text.isdigit():
        return None, malformed
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:])), malformed
    except ValueError:
        return None, malformed


def test_integer_dates_on_random_values(spark):
    rng = random.Random(3)
    values = [None, 0, -2020101, 1234, 99991231, 10000101, 20240229, 20230229, 20231301, 20230400]
    values += [rng.randint(19000101, 20301231) for _ in range(800)]
    values += [rng.randint(-99999999, 999999999) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    for r in df.select("d", int_to_date("d").alias("x"), is_malformed_int_date("d").alias("m")).collect():
        date, malformed = _date(r.d)
        assert r.x == date, r
        assert bool(r.m) == malformed, r
