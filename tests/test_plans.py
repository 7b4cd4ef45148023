"""Physical plans: built-in expressions only, pruned scans and the expected shuffles."""

from __future__ import annotations

import re

import pytest

from silverline import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

READ_ONLY_JOBS = [
    jobs.filter_valid_customer_id,
    jobs.check_customer_name_spaces,
    jobs.check_order_number_spaces,
    jobs.check_order_date_format,
    jobs.check_sales_date_order,
    jobs.check_sales_orphan_customers,
    jobs.match_product_categories,
    jobs.match_sold_products,
    jobs.check_customer_key,
    jobs.check_sales_consistency,
    jobs.check_sales_orphan_products,
    jobs.check_repeated_sales_lines,
    jobs.profile_erp_codes,
    jobs.sales_row_issues,
    jobs.product_row_issues,
    jobs.customer_row_issues,
    jobs.bronze_column_profile,
    jobs.column_distinct_approx,
    jobs.sales_product_version_lookup,
    jobs.csv_coerce_types,
    jobs.csv_load_warnings,
    jobs.customer_erp_link,
    jobs.dedup_latest_customer,
    jobs.product_validity_end,
    jobs.parse_int_dates,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_in_the_plan(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_single_column_check_reads_one_column(spark, small):
    plan = _plan(jobs.check_order_number_spaces(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["sls_ord_num:string"]


def test_cost_check_pushes_its_filter_to_the_scan(spark, small):
    plan = _plan(jobs.check_product_cost(spark, small))
    assert "PushedFilters: [Or(LessThan(prd_cost,0),IsNull(prd_cost))]" in plan
    assert re.findall(r"ReadSchema: struct<([^>]*)>", plan) == ["prd_cost:int"]


def test_sales_cleansing_does_not_shuffle(spark, small):
    from silverline.operators.cleanse import clean_sales

    plan = _plan(clean_sales(jobs.read_table(spark, small, "crm_sales_details")))
    assert "Exchange" not in plan


def test_customer_cleansing_filters_before_its_shuffle(spark, small):
    from silverline.operators.cleanse import clean_customers

    plan = _plan(clean_customers(jobs.read_table(spark, small, "crm_cust_info")))
    assert "PushedFilters: [IsNotNull(cst_id), Not(EqualTo(cst_id,0))]" in plan


def test_single_order_lines_are_held_as_hashes(spark, small):
    plan = _plan(jobs.check_repeated_sales_lines(spark, small))
    scanned = [line for line in plan.splitlines() if "HashAggregate" in line][-1]
    assert "keys=[__hash" in scanned
