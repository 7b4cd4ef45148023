"""DataFrame operators on small hand-made tables, checked against brute force in Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from silverline.operators import checks, history, profile
from silverline.operators.cleanse import clean_customers, clean_products
from silverline.operators.graph import components
from silverline.schemas import BRONZE

D = dt.date


def _customers(spark, rows):
    full = [(i, f"CU{i}", "a", "b", "S", "F", d) for i, d in rows]
    return spark.createDataFrame(full, BRONZE["crm_cust_info"])


def test_latest_records_keep_ties_and_drop_missing_ids(spark):
    rows = [
        (1, D(2025, 1, 1)), (1, D(2025, 2, 1)),
        (2, D(2025, 3, 1)), (2, D(2025, 3, 1)),
        (3, None), (3, D(2025, 1, 1)),
        (4, None), (4, None),
        (-1, D(2025, 1, 1)),
        (0, D(2025, 5, 1)), (None, D(2025, 5, 1)),
    ]
    got = Counter((r.cst_id, r.cst_create_date) for r in clean_customers(_customers(spark, rows)).collect())
    assert got == Counter({
        (1, D(2025, 2, 1)): 1, (2, D(2025, 3, 1)): 2, (3, D(2025, 1, 1)): 1, (4, None): 2, (-1, D(2025, 1, 1)): 1,
    })


def test_latest_per_key_is_idempotent(spark):
    rows = [(i % 7, D(2024, 1 + i % 5, 1)) for i in range(60)]
    df = _customers(spark, rows)
    once = history.latest_per_key(df, ["cst_id"], "cst_create_date")
    twice = history.latest_per_key(once, ["cst_id"], "cst_create_date")
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_product_intervals(spark):
    rows = [
        (1, "AA-BB-X-1", "n", 1, "R ", D(2023, 1, 1), D(2020, 1, 1)),
        (2, "AA-BB-X-1", "n", 1, "M", D(2024, 3, 1), None),
        (3, "CC-DD-X-1", "n", 1, "s", D(2023, 6, 1), D(2030, 1, 1)),
        (4, "AA-BB-Y", "n", 1, "T\r", D(2023, 1, 1), None),
        (5, "AA-BB-Y", "n", 1, None, D(2023, 1, 1), None),
        (6, "AA-B", "n", 1, "", D(2023, 1, 1), None),
    ]
    df = spark.createDataFrame(rows, BRONZE["crm_prd_info"])
    got = {r.prd_id: r for r in clean_products(df).collect()}
    assert [(got[i].cat_key, got[i].prd_key, got[i].prd_end_dt) for i in range(1, 7)] == [
        ("AA_BB", "X-1", D(2024, 2, 29)),
        ("AA_BB", "X-1", None),
        ("CC_DD", "X-1", None),
        ("AA_BB", "Y", D(2022, 12, 31)),
        ("AA_BB", "Y", None),
        ("AA_B", "", None),
    ]
    assert [got[i].prd_line for i in range(1, 7)] == ["Road", "Mountain", "Other Sales", "N/A", "N/A", "N/A"]


def test_intervals_are_contiguous(spark, medium):
    products = spark.read.parquet(f"{medium}/crm_prd_info.parquet")
    closed = history.close_intervals(products, ["prd_key"], "prd_start_dt", "prd_end_dt", "prd_id").collect()
    by_key = defaultdict(list)
    for r in closed:
        by_key[r.prd_key].append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: (r.prd_start_dt is not None, r.prd_start_dt, r.prd_id is not None, r.prd_id))
        for earlier, later in zip(versions, versions[1:]):
            if later.prd_start_dt is not None:
                assert earlier.prd_end_dt == later.prd_start_dt - dt.timedelta(days=1)
        assert versions[-1].prd_end_dt is None


def _keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k bigint")


def test_orphans_follow_not_in(spark):
    child = _keys(spark, [1, 2, 2, None])
    cases = [([1], [2, 2]), ([1, None], []), ([], [1, 2, 2, None])]
    for parent_keys, want in cases:
        parent = _keys(spark, parent_keys)
        got = [r.k for r in checks.orphans(child, "k", parent, "k").collect()]
        assert sorted(got, key=lambda x: (x is None, x)) == want, parent_keys


def test_semi_and_anti_match_partition_the_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "a"), (5, "c")], "id int, k string")
    other = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    hit = sorted(r.id for r in checks.matching(rows, "k", other, "k").collect())
    miss = sorted(r.id for r in checks.not_matching(rows, "k", other, "k").collect())
    assert hit == [1, 2, 4]
    assert miss == [3, 5]


def test_key_violations_group_nulls(spark):
    df = _keys(spark, [1, 2, 2, None, None, 0, 3])
    got = {r.k: r.unique_id for r in checks.key_violations(df, "k").collect()}
    assert got == {2: 2, None: 2, 0: 1}


def test_repeated_rows_count_copies(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a"), (2, "b"), (2, "b"), (2, "b")], "a int, b string")
    got = {(r.a, r.b): r.copies for r in checks.repeated_rows(df).collect()}
    assert got == {(1, None): 2, (2, "b"): 3}


def test_repeated_rows_tell_apart_rows_with_equal_hashes(spark):
    # Hashing skips NULL, so both rows have the same hash.
    df = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    assert checks.repeated_rows(df).isEmpty()
    assert [tuple(r) for r in checks.repeated_rows(df.union(df.limit(1))).collect()] == [(1, None, 2)]


def test_newest_records_of_a_clustered_table(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, None, "d"), (None, 1, "e"), (None, None, "f")]
    df = spark.createDataFrame(rows, "k int, d int, v string")
    for clustered in (False, True):
        kept = history.latest_per_key(df, ["k"], "d", clustered)
        assert {r.v for r in kept.collect()} == {"a", "b", "d", "e"}


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for n, k in pairs:
        find(n)
        by_key[k].append(n)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for n in parent:
        members[find(n)].add(n)
    return {n: (min(m), len(m)) for m in members.values() for n in m}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    # A long chain (ids linked one after another), a star, and random links.
    pairs = [(i, f"chain{i // 2}") for i in range(1, 41)] + [(i + 1, f"chain{i // 2}") for i in range(1, 40, 2)]
    pairs += [(100, "hub"), (101, "hub"), (102, "hub"), (102, "x"), (103, "x")]
    pairs += [(rng.randint(200, 260), f"r{rng.randint(0, 40)}") for _ in range(80)]
    pairs += [(999, "alone")]
    df = spark.createDataFrame(pairs, "id bigint, key string")
    got = {r.id: (r.component_id, r.component_size) for r in components(df, "id", "key").collect()}
    assert got == _brute_components(pairs)


def test_profile_counts(spark):
    df = spark.createDataFrame(
        [(" a", 1), ("a", 1), ("", None), (None, 2), ("a ", 3), ("a", 3)], "t string, n int"
    )
    got = {r.column_name: r for r in profile.column_profile({"t1": df}).collect()}
    t, n = got["t"], got["n"]
    assert (t.row_count, t.null_count, t.blank_count, t.padded_count, t.distinct_count) == (6, 1, 1, 2, 4)
    assert (t.min_length, t.max_length) == (0, 2)
    assert (n.null_count, n.blank_count, n.distinct_count, n.min_length) == (1, 0, 3, None)


def test_approx_distinct_within_five_percent(spark, medium):
    tables = {n: spark.read.parquet(f"{medium}/{n}.parquet") for n in BRONZE}
    exact = {(r.table_name, r.column_name): r.distinct_count for r in profile.column_profile(tables).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in profile.approx_distinct(tables).collect()}
    assert set(exact) == set(approx) and len(exact) == 32
    for key, count in exact.items():
        assert abs(approx[key] - count) <= 0.05 * count, key


def test_version_lookup_picks_the_valid_version(spark):
    facts = spark.createDataFrame(
        [("A", D(2023, 5, 1)), ("A", D(2024, 5, 1)), ("A", D(2020, 1, 1)), ("B", D(2024, 1, 1)), (None, D(2024, 1, 1))],
        "k string, at date",
    )
    versions = spark.createDataFrame(
        [(1, "A", D(2023, 1, 1), D(2023, 12, 31)), (2, "A", D(2024, 1, 1), None)],
        "v int, vk string, s date, e date",
    )
    got = sorted(
        ((r.k, r.at, r.v) for r in history.version_at(facts, versions, "k", "vk", "at", "s", "e").collect()),
        key=lambda x: (str(x[0]), x[1]),
    )
    assert got == [
        ("A", D(2020, 1, 1), None), ("A", D(2023, 5, 1), 1), ("A", D(2024, 5, 1), 2),
        ("B", D(2024, 1, 1), None), (None, D(2024, 1, 1), None),
    ]


def test_row_issues_agree_with_the_single_checks(spark, medium):
    sales = spark.read.parquet(f"{medium}/crm_sales_details.parquet")
    products = spark.read.parquet(f"{medium}/crm_prd_info.parquet")
    customers = clean_customers(spark.read.parquet(f"{medium}/crm_cust_info.parquet"))
    tagged = checks.sales_issues(sales, products, customers)
    assert tagged.count() == sales.count()
    counts = {
        r.code: r.n
        for r in tagged.select(F.explode("issues").alias("code")).groupBy("code").agg(F.count("*").alias("n")).collect()
    }
    assert counts["padded_order_number"] == checks.untrimmed(sales, "sls_ord_num").count()
    assert counts["bad_order_date"] == checks.invalid_int_date(sales, "sls_order_dt").count()
    assert counts["dates_out_of_order"] == checks.out_of_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]).count()
    assert counts["orphan_customer"] == checks.orphans(sales, "sls_cust_id", customers, "cst_id").count()


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).selectExpr("id", "explode(array(id, id + 1)) AS key")
    assert {(r.component_id, r.component_size) for r in components(chain, "id", "key").collect()} == {(0, 200)}


def test_profile_lists_the_columns_of_an_empty_table(spark):
    empty = {"t": spark.createDataFrame([], "a string, b int")}
    got = {tuple(r) for r in profile.column_profile(empty).collect()}
    assert got == {("t", c, 0, 0, 0, 0, 0, None, None) for c in "ab"}
    assert {tuple(r) for r in profile.approx_distinct(empty).collect()} == {("t", "a", 0.0), ("t", "b", 0.0)}
