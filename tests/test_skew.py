"""Results stay exact when one key holds a third of the rows and adaptive execution splits it."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from silverline.operators import checks, history
from silverline.schemas import BRONZE

HOT = 42


@pytest.fixture()
def split_skew(spark):
    """Make adaptive execution treat even small partitions as skewed and split them."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _was_split(df) -> bool:
    """Whether adaptive execution split a skewed partition of a join in ``df``'s final plan."""
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def _customer_rows(n):
    rng = random.Random(9)
    rows = []
    for i in range(n):
        cid = HOT if i % 3 == 0 else rng.randint(1, n // 4)
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
        rows.append((cid, f"CU{cid}", "a", "b", "S", "F", day))
    return rows


def test_newest_records_with_a_hot_id(spark, split_skew):
    # Spark folds the newest-date condition into the join keys, so a hot id's
    # rows spread over its distinct dates before any split is needed.
    rows = _customer_rows(6000)
    df = spark.createDataFrame(rows, BRONZE["crm_cust_info"]).repartition(8)
    got = Counter(tuple(r) for r in history.latest_per_key(df, ["cst_id"], "cst_create_date").collect())
    newest = defaultdict(lambda: dt.date.min)
    for r in rows:
        newest[r[0]] = max(newest[r[0]], r[6])
    want = Counter(r for r in rows if r[6] == newest[r[0]])
    assert got == want


def test_orphans_with_a_hot_key(spark, split_skew):
    rng = random.Random(4)
    child_keys = [HOT if i % 3 == 0 else rng.randint(0, 3000) for i in range(9000)]
    parent_keys = [k for k in range(0, 3000, 2)] + [HOT]
    child = spark.createDataFrame([(k, i) for i, k in enumerate(child_keys)], "k bigint, i bigint").repartition(8)
    parent = spark.createDataFrame([(k,) for k in parent_keys], "k bigint")
    out = checks.orphans(child, "k", parent, "k")
    got = sorted(r.i for r in out.collect())
    assert _was_split(out)
    present = set(parent_keys)
    assert got == [i for i, k in enumerate(child_keys) if k not in present]


def test_version_lookup_with_a_hot_product(spark, split_skew):
    rng = random.Random(2)
    facts = []
    for i in range(9000):
        key = "HOT" if i % 3 == 0 else f"P{rng.randint(0, 300)}"
        facts.append((i, key, dt.date(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 700))))
    versions = []
    for p in ["HOT"] + [f"P{j}" for j in range(301)]:
        versions.append((f"{p}-1", p, dt.date(2023, 1, 1), dt.date(2023, 12, 31)))
        versions.append((f"{p}-2", p, dt.date(2024, 1, 1), None))
    f = spark.createDataFrame(facts, "i bigint, k string, at date").repartition(8)
    v = spark.createDataFrame(versions, "vid string, vk string, s date, e date")
    out = history.version_at(f, v, "k", "vk", "at", "s", "e")
    got = {r.i: r.vid for r in out.collect()}
    assert _was_split(out)
    want = {i: f"{k}-1" if at.year == 2023 else f"{k}-2" for i, k, at in facts}
    assert got == want
