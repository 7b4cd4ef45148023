"""The gold layer: a star of customer and product dimensions around the sales facts, and reports on it.

Dimension keys are natural and unique: the customer id, and the product number
with its start date.  So a join of the facts to both dimensions keeps every
order line exactly once.  Reports add up the sales per product and day before
any join, so a product sold in a third of all lines is a few hundred rows there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import UNKNOWN_CODE, trim_spaces
from ..operators.history import greatest_row, version_at
from ..operators.joins import aggregate_for_join
from ..session import stored
from .warehouse import Warehouse


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id; of tied silver records the greatest is taken whole."""
    return greatest_row(customers, ["cst_id"])


def dim_products(products: DataFrame) -> DataFrame:
    """One row per product number and start date, valid until the day before the next start.

    Silver versions come from raw keys, and two raw keys can share one product
    number; their intervals are therefore closed anew per number.  Versions
    without a number or a start date can hold no sale and are left out.
    """
    known = products.where((F.col("prd_key") != "") & F.col("prd_start_dt").isNotNull())
    unique = greatest_row(known.drop("prd_end_dt"), ["prd_key", "prd_start_dt"])
    following = F.lead("prd_start_dt").over(Window.partitionBy("prd_key").orderBy("prd_start_dt"))
    return unique.withColumn("prd_end_dt", F.date_sub(following, 1))


def _write_models(wh: Warehouse, models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, df in models.items():
        df.write.mode("overwrite").saveAsTable(wh.table("gold", name))
    return {name: wh.read("gold", name) for name in models}


def write_dimensions(wh: Warehouse, customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Write both dimensions as gold tables and return them by name."""
    return _write_models(wh, {"dim_customers": dim_customers(customers), "dim_products": dim_products(products)})


def write_star(wh: Warehouse, customers: DataFrame, products: DataFrame, sales: DataFrame) -> dict[str, DataFrame]:
    """Write both dimensions and the facts (every silver order line) as gold tables and return them by name."""
    return write_dimensions(wh, customers, products) | _write_models(wh, {"fact_sales": sales})


def sales_with_dimensions(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact with its customer and the product version valid on its order date, NULL where there is none."""
    facts, customers = star["fact_sales"], star["dim_customers"]
    known = facts.join(customers, facts["sls_cust_id"] == customers["cst_id"], "left")
    return version_at(
        known, star["dim_products"], "sls_prd_key", "prd_key", "sls_order_dt", "prd_start_dt", "prd_end_dt"
    )


def _daily_sales(sales: DataFrame) -> DataFrame:
    """Quantity and revenue per product and order date, NULL amounts counting as 0."""
    return sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        F.coalesce(F.sum("sls_quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("revenue"),
    )


def margin_by_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Quantity, revenue, cost and margin per product version; ``versions`` is the product dimension.

    Sales without a version form one row per product key, with NULL start
    date, cost and margin.  A missing or negative unit cost gives NULL too.
    """
    dated = version_at(
        _daily_sales(sales), versions.select("prd_key", "prd_start_dt", "prd_end_dt", "prd_cost"),
        "sls_prd_key", "prd_key", "sls_order_dt", "prd_start_dt", "prd_end_dt",
    )
    totals = dated.groupBy("sls_prd_key", "prd_start_dt").agg(
        F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"), F.max("prd_cost").alias("unit_cost")
    )
    cost = F.when(F.col("unit_cost") >= 0, F.col("quantity") * F.col("unit_cost"))
    return totals.select(
        "sls_prd_key", "prd_start_dt", "quantity", "revenue",
        cost.alias("cost"), (F.col("revenue") - cost).alias("margin"),
    )


def revenue_by_day(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue per order date and category name; each order line counts once.

    A product code takes the first name, in sort order, among the categories
    of all its versions, and N/A when it has none.
    """
    names = categories.where((F.col("id") != "") & (F.col("cat") != "")).groupBy("id").agg(F.min("cat").alias("cat"))
    codes = products.where(F.col("prd_key") != "").select("prd_key", "cat_key").distinct()
    by_code = codes.join(names, F.col("cat_key") == F.col("id")).groupBy("prd_key").agg(F.min("cat").alias("cat"))
    dated = _daily_sales(sales).join(by_code, F.col("sls_prd_key") == F.col("prd_key"), "left")
    return dated.groupBy(
        F.col("sls_order_dt").alias("order_date"), F.coalesce("cat", F.lit(UNKNOWN_CODE)).alias("category")
    ).agg(F.sum("revenue").alias("revenue"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers, their share of the cohort and revenue per month of first order and months since.

    Order lines without a date or a customer id (NULL or 0) are left out.  The
    sales are first added up per customer and month, so the window over a
    customer holds one row per month, however much the customer buys.
    """
    month = F.trunc("sls_order_dt", "month")
    monthly = sales.where(F.col("sls_order_dt").isNotNull() & (F.col("sls_cust_id") != 0)).groupBy(
        "sls_cust_id", month.alias("month")
    ).agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("revenue"))
    joined = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    offset = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = joined.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    # Every customer of a cohort orders in its first month, so that month counts the whole cohort.
    everyone = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month", "month_offset", "customers", (F.col("customers") / everyone).alias("retention"), "revenue"
    )


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order: how many orders, and how often compared with chance.

    Order numbers lose their outer spaces; lines without an order number or a
    product key are left out.  ``lift`` is 1 when two products meet as often as
    they would if orders were filled independently.
    """
    order, product = trim_spaces("sls_ord_num"), F.col("sls_prd_key")
    lines = sales.select(order.alias("order"), product.alias("product")).where("order != '' AND product != ''")
    baskets = stored(lines.distinct(), "baskets")
    n_orders = baskets.select(F.count_distinct("order")).first()[0]
    pairs = (
        baskets.withColumnRenamed("product", "product_a")
        .join(baskets.withColumnRenamed("product", "product_b"), "order")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        orders = aggregate_for_join(
            baskets.withColumnRenamed("product", f"product_{side}"), f"product_{side}",
            F.count(F.lit(1)).alias(f"orders_{side}"),
        )
        pairs = pairs.join(orders, f"product_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.lit(float(n_orders)) / by_chance).alias("lift"),
    )


def sales_by_category_month(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly sales per product category: order lines, distinct orders, quantity and revenue.

    ``sales`` and ``products`` are silver rows, ``categories`` the cleansed
    category table.  Every version of a product code shares one category, so a
    line's category comes from a per-code lookup (one row per code) rather
    than from the version valid on its date.  Names come from a per-id lookup
    too, so repeated product or category rows never count a line twice.
    Lines with no order date or no known product form groups with NULL month
    or category; nothing is dropped.  The grouping is combined map-side
    before its shuffle, so a hot product adds one partial row per task.
    """
    by_code = aggregate_for_join(
        products.where(F.col("prd_key").isNotNull()).withColumnRenamed("prd_key", "__code"),
        "__code",
        F.min("cat_key").alias("cat_key"),
    )
    names = categories.groupBy(F.col("id").alias("__id")).agg(
        F.min("cat").alias("cat"), F.min("subcat").alias("subcat")
    )
    lines = sales.join(by_code, sales["sls_prd_key"] == by_code["__code"], "left").join(
        names, F.col("cat_key") == F.col("__id"), "left"
    )
    return lines.groupBy(
        F.trunc("sls_order_dt", "month").alias("order_month"), "cat_key", "cat", "subcat"
    ).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"),
        F.sum("sls_sales").cast("bigint").alias("revenue"),
    )
