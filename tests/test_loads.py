"""Table writes, whole loads, merges, the CSV scan and the streaming jobs.

Inputs are either the smallest input folder or rows the tests write to a
fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from silverline import jobs
from silverline.operators.cleanse import clean_customers, clean_products
from silverline.plans import merge, warehouse
from silverline.schemas import BRONZE, EXTRACT_LINES, SOURCES
from silverline.session import scratch_path
from silverline.sources import extracts
from silverline.streaming import landing


def _bag(df, drop=()):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


def test_refresh_replaces_rows_and_keeps_the_definition(spark, small):
    wh = jobs.new_warehouse(spark)
    target = wh.table("bronze", "crm_prd_info")
    source = jobs.read_table(spark, small, "crm_prd_info")
    warehouse.append(source.limit(3), target)
    before = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
    warehouse.refresh(source, target)
    warehouse.refresh(source, target)
    after = spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()
    assert _bag(wh.read("bronze", "crm_prd_info")) == _bag(source)
    keep = {"Location", "Provider", "Type"}
    assert [r for r in before if r[0] in keep or not r[0].startswith("#")][:7] == [
        r for r in after if r[0] in keep or not r[0].startswith("#")
    ][:7]


def test_append_binds_by_position(spark, small):
    wh = jobs.new_warehouse(spark)
    out = jobs.table_append_select(spark, small)
    cust = jobs.read_table(spark, small, "crm_cust_info")
    assert _bag(out) == Counter({k: 2 * v for k, v in _bag(cust).items()})
    del wh


def test_append_with_swapped_aliases_still_binds_by_position(spark):
    wh = jobs.new_warehouse(spark)
    target = wh.table("bronze", "erp_loc_a101")
    swapped = spark.createDataFrame([("CU1", "DE")], "cntry string, cid string")
    warehouse.append(swapped, target, ["cid", "cntry"])
    assert [tuple(r) for r in wh.read("bronze", "erp_loc_a101").collect()] == [("CU1", "DE")]


def test_bronze_load_is_repeatable(spark, small):
    wh = jobs.new_warehouse(spark)
    lines = jobs.read_table(spark, small, "extract_lines")
    first = {r.table_name: r.row_count for r in warehouse.load_bronze(wh, lines).collect()}
    contents = {s.table: _bag(wh.read("bronze", s.table)) for s in SOURCES}
    second = {r.table_name: r.row_count for r in warehouse.load_bronze(wh, lines).collect()}
    assert first == second
    assert contents == {s.table: _bag(wh.read("bronze", s.table)) for s in SOURCES}
    for s in SOURCES:
        assert first[s.table] == extracts.bronze_rows(lines, s.name).count()


def test_bronze_load_leaves_a_table_without_files_empty(spark, small):
    wh = jobs.new_warehouse(spark)
    lines = jobs.read_table(spark, small, "extract_lines").where(
        extracts.source_of("file_path") != "loc_a101"
    )
    counts = {r.table_name: r.row_count for r in warehouse.load_bronze(wh, lines).collect()}
    assert counts["erp_loc_a101"] == 0 and counts["crm_cust_info"] > 0


def test_silver_load_overwrites_and_appends(spark, small):
    bronze = jobs.read_bronze(spark, small)
    wh = jobs.new_warehouse(spark)
    first = {r.item: r.row_count for r in warehouse.load_silver(wh, bronze).collect()}
    second = {r.item: r.row_count for r in warehouse.load_silver(wh, bronze).collect()}
    assert first == second and len(first) == 17
    assert first["crm_cust_info"] == clean_customers(bronze["crm_cust_info"]).count()
    assert first["crm_prd_info"] == bronze["crm_prd_info"].count()
    assert first["crm_sales_details"] == bronze["crm_sales_details"].count()
    appended = {r.table_name: (r.row_count, r.stamp_count) for r in jobs.silver_load_append(spark, small).collect()}
    for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details"):
        assert appended[name] == (2 * first[name], 2)


def test_stamps_differ_between_writes(spark, small):
    wh = jobs.new_warehouse(spark)
    table = wh.table("silver", "crm_cust_info")
    rows = clean_customers(jobs.read_table(spark, small, "crm_cust_info"))
    warehouse.write_stamped(rows, table)
    warehouse.write_stamped(rows, table, mode="append")
    stamps = sorted(r[0] for r in wh.read("silver", "crm_cust_info").select(warehouse.AUDIT_COLUMN).distinct().collect())
    assert len(stamps) == 2 and stamps[0] < stamps[1]
    row = jobs.audit_timestamp(spark, small).first()
    assert row.row_count == row.stamped == rows.count() and row.distinct_stamps == 1 and row.stamp_ok


def test_full_rebuild_counts(spark, small):
    got = {(r.layer, r.table_name): r.row_count for r in jobs.full_rebuild(spark, small).collect()}
    assert len(got) == 12
    lines = jobs.read_table(spark, small, "extract_lines")
    for s in SOURCES:
        assert got[("bronze", s.table)] == extracts.bronze_rows(lines, s.name).count()
    for name in ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert got[("silver", name)] == 0
    fresh_customers = extracts.bronze_rows(lines, "cust_info")
    assert got[("silver", "crm_cust_info")] == clean_customers(fresh_customers).count()


def test_customer_merge_equals_cleansing_the_union(spark, small):
    bronze = jobs.read_table(spark, small, "crm_cust_info")
    lines = jobs.read_table(spark, small, "extract_lines")
    extra = extracts.source_lines(lines, "cust_info")
    want = _bag(clean_customers(bronze.unionByName(extra)))
    all_at_once = merge.merge_customer_batches(jobs.new_warehouse(spark), bronze, lines)
    one_by_one = merge.merge_customer_batches(jobs.new_warehouse(spark), bronze, lines, one_at_a_time=True)
    assert _bag(all_at_once) == want
    assert _bag(one_by_one) == want


def test_product_merge_equals_cleansing_the_union(spark, small):
    bronze = jobs.read_table(spark, small, "crm_prd_info")
    lines = jobs.read_table(spark, small, "extract_lines")
    extra = extracts.source_lines(lines, "prd_info")
    want = _bag(clean_products(bronze.unionByName(extra)))
    assert _bag(merge.merge_product_batches(jobs.new_warehouse(spark), bronze, lines)) == want
    assert _bag(merge.merge_product_batches(jobs.new_warehouse(spark), bronze, lines, one_at_a_time=True)) == want


def _write_text(root: str, name: str, text: str) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_scan_reads_fields_by_position(spark):
    root = scratch_path(spark, "scan").removeprefix("file:")
    # Made-up extract lines: CRLF endings, blanks, \N, padding, a stray quote, short and long lines.
    _write_text(root, "a/x.csv", 'H1,H2,H3\r\n7, a ,2025-01-02\r\n,,\r\n\\N,\\N,\\N\r\nx,"q,0000-00-00\r\nshort\r\n\r\n1,2,3,4')
    _write_text(root, "b/y.csv", "H1,H2,H3\nz,z,z\n\nz,z,z")
    got = extracts.scan_delimited(spark, f"{root}/*/*.csv", ["a", "b", "c"], base=root)
    rows = Counter(tuple(r) for r in got.collect())
    assert rows == Counter({
        ("a/x.csv", "7", " a ", "2025-01-02"): 1,
        ("a/x.csv", "", "", ""): 1,
        ("a/x.csv", "\\N", "\\N", "\\N"): 1,
        ("a/x.csv", "x", '"q', "0000-00-00"): 1,
        ("a/x.csv", "short", None, None): 1,
        ("a/x.csv", "", None, None): 1,
        ("b/y.csv", "", None, None): 1,
        ("a/x.csv", "1", "2", "3"): 1,
        ("b/y.csv", "z", "z", "z"): 2,
    })


def test_load_warnings_cover_the_altered_fields(spark, small):
    lines = jobs.read_table(spark, small, "extract_lines")
    warnings = extracts.load_warnings(lines)
    assert warnings.where(F.col("line_no") <= 1).count() == 0
    reasons = {r.reason for r in warnings.select("reason").distinct().collect()}
    assert reasons <= {"missing_field", "blank_number", "bad_number", "bad_date", "too_long", "extra_fields"}
    keys = warnings.groupBy("file_path", "line_no", "field_no").count().where("count > 1")
    assert keys.count() == 0


def _land(spark, lines, root, parts=2):
    lines.repartition(parts, "file_path").write.mode("append").parquet(root)


def _stream(spark, root):
    return spark.readStream.schema(EXTRACT_LINES).option("maxFilesPerTrigger", 1).parquet(root)


def test_customer_stream_matches_the_batch_merge(spark, small):
    bronze = jobs.read_table(spark, small, "crm_cust_info")
    lines = jobs.read_table(spark, small, "extract_lines")
    root = scratch_path(spark, "landing")
    checkpoint = scratch_path(spark, "stream")
    table = landing.customer_table(spark, scratch_path(spark, "customers"))
    landing.start_customer_table(table, bronze)
    late_first = lines.orderBy(F.col("landed_at").desc())
    _land(spark, late_first, root)
    landing.stream_customer_upsert(_stream(spark, root), table, checkpoint)
    want = _bag(clean_customers(bronze.unionByName(extracts.source_lines(lines, "cust_info"))))
    assert _bag(table.read()) == want


def test_bronze_stream_matches_the_bronze_load(spark, small):
    lines = jobs.read_table(spark, small, "extract_lines")
    root = scratch_path(spark, "landing")
    tables = landing.bronze_tables(spark, scratch_path(spark, "bronze"))
    _land(spark, lines, root, parts=3)
    landing.stream_bronze_refresh(_stream(spark, root), tables, scratch_path(spark, "stream"))
    for s in SOURCES:
        assert _bag(tables[s.table].read(), drop=("batch_date",)) == _bag(extracts.bronze_rows(lines, s.name)), s.table


def test_sales_stream_appends_every_line_once(spark, small):
    lines = jobs.read_table(spark, small, "extract_lines")
    root = scratch_path(spark, "landing")
    out = scratch_path(spark, "history")
    checkpoint = scratch_path(spark, "stream")
    _land(spark, lines, root)
    landing.stream_sales_history(_stream(spark, root), out, checkpoint)
    landing.stream_sales_history(_stream(spark, root), out, checkpoint)
    got = spark.read.parquet(out)
    assert _bag(got) == _bag(landing.sales_history_rows(lines))
    assert got.groupBy("file_path", "line_no").count().where("count > 1").count() == 0


def test_bronze_schemas_match_the_source_columns():
    for s in SOURCES:
        assert s.columns == BRONZE[s.table].fieldNames()


def test_bucketed_commit_rewrites_only_touched_buckets(spark):
    from silverline.streaming.snapshots import BucketedSnapshotTable

    table = BucketedSnapshotTable(spark, scratch_path(spark, "buckets"), BRONZE["erp_loc_a101"], "cid", 8)
    first = spark.createDataFrame([(f"CU{i}", "DE") for i in range(200)], BRONZE["erp_loc_a101"])
    table.commit(first, 0)
    update = spark.createDataFrame([("CU7", "FR")], BRONZE["erp_loc_a101"])
    touched = table.touched(update)
    assert len(touched) == 1
    rest = table.read(before=1, buckets=touched).where(F.col("cid") != "CU7")
    table.commit(rest.unionByName(update), 1)
    versions = table.current()
    assert sorted(v for v in versions.values()) == [0] * 7 + [1]
    got = {r.cid: r.cntry for r in table.read().collect()}
    assert len(got) == 200 and got["CU7"] == "FR" and got["CU8"] == "DE"
    assert table.read(before=1).where(F.col("cid") == "CU7").first().cntry == "DE"
    # A replayed micro-batch leaves the table as it was.
    table.commit(rest.unionByName(update), 1)
    assert table.current() == versions and table.read().count() == 200


def test_newest_file_with_only_a_header_empties_the_table(spark):
    rows = [
        ("landing/source_erp/loc_a101/2025-01-06/loc_a101_001.csv", 1, "CID,CNTRY"),
        ("landing/source_erp/loc_a101/2025-01-06/loc_a101_001.csv", 2, "CU1,DE"),
        ("landing/source_erp/loc_a101/2025-01-13/loc_a101_001.csv", 1, "CID,CNTRY"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    assert extracts.bronze_rows(lines, "loc_a101").count() == 0
    assert extracts.bronze_rows(lines.limit(2), "loc_a101").count() == 1


def test_scan_finds_headers_across_blocks_and_batches(spark):
    root = scratch_path(spark, "scan").removeprefix("file:")
    for name in "abc":
        _write_text(root, f"{name}.csv", "head\n" + "".join(f"{name}{i}\n" for i in range(400)))
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")
    before = {name: spark.conf.get(name) for name in names}
    try:
        spark.conf.set(names[0], "700")
        spark.conf.set(names[1], "7")
        got = Counter(r.v for r in extracts.scan_delimited(spark, f"{root}/*.csv", ["v"]).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == Counter(f"{name}{i}" for name in "abc" for i in range(400))


def test_streamed_batch_of_only_a_header_empties_its_table(spark):
    # Made-up extract lines: a batch with one customer location, then a newer one with none.
    path = "landing/source_erp/loc_a101/{0}/loc_a101_001.csv"
    tables = landing.bronze_tables(spark, scratch_path(spark, "bronze"))
    root, checkpoint = scratch_path(spark, "landing"), scratch_path(spark, "stream")
    seen = []
    for day, lines in [("2025-01-06", ["CID,CNTRY", "CU1,DE"]), ("2025-01-13", ["CID,CNTRY"])]:
        rows = [(path.format(day), i, line, dt.datetime(2025, 1, 20)) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, EXTRACT_LINES).write.mode("append").parquet(root)
        landing.stream_bronze_refresh(_stream(spark, root), tables, checkpoint)
        summary = {r.table_name: r for r in landing.bronze_summary(tables).collect()}
        seen.append((str(summary["erp_loc_a101"].batch_date), summary["erp_loc_a101"].row_count))
    assert seen == [("2025-01-06", 1), ("2025-01-13", 0)]


def test_reset_leaves_three_empty_layers(spark, small):
    got = {r.layer: (r.tables_before, r.tables_after) for r in jobs.layers_reset(spark, small).collect()}
    assert got == {"bronze": (6, 0), "silver": (6, 0), "gold": (0, 0)}
