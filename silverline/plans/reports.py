"""Reports on customers and deliveries over the silver tables.

Sales are added up per customer first, so the joins and windows that follow see
few rows however much a customer buys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import UNKNOWN_CODE, trim_spaces
from ..operators.joins import aggregate_for_join
from ..operators.ranking import rank_descending

ACTIVE_DAYS = (1, 7, 30, 365)

# A product's usual revenue on a day with sales: within this many spreads of the quartiles
# over the days before, which must include a least number of days with sales.
USUAL_DAYS = 90
LEAST_DAYS = 10
SPREADS = 3


def customer_report(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per customer: master data, first and last order, orders, products, quantity, revenue and revenue rank.

    ``customers`` has one row per ``cst_id`` with the ERP's ``bdate`` and
    ``cntry``.  Customers without sales count 0; sales of others drop out.
    Blank order numbers and product keys are no orders and products.
    """
    order, product = (F.nullif(c, F.lit("")) for c in (trim_spaces("sls_ord_num"), F.col("sls_prd_key")))
    bought = aggregate_for_join(
        sales.withColumns({"__order": order, "__product": product}), "sls_cust_id",
        F.min("sls_order_dt").alias("first_order_dt"), F.max("sls_order_dt").alias("last_order_dt"),
        F.count_distinct("__order").alias("orders"), F.count_distinct("__product").alias("products"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"), F.sum("sls_sales").cast("bigint").alias("revenue"),
    )
    joined = customers.join(bought, F.col("cst_id") == F.col("sls_cust_id"), "left")
    zero = F.lit(0).cast("bigint")
    report = joined.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_gndr", "bdate", "cntry", "first_order_dt", "last_order_dt",
        *[F.coalesce(c, zero).alias(c) for c in ("orders", "products", "quantity", "revenue")],
    )
    return rank_descending(report, "revenue", "revenue_rank")


def active_customers(sales: DataFrame, days: tuple[int, ...] = ACTIVE_DAYS) -> DataFrame:
    """The exact number of distinct customers with an order in the last ``days`` days, for every order date.

    A customer is active from an order until the period ends or the next order
    takes over, so each order date of a customer adds 1 on one day and takes it
    back on another.  The running sum of these changes has one row per calendar day.
    """
    dated = sales.where(F.col("sls_order_dt").isNotNull() & (F.col("sls_cust_id") != 0))
    visits = dated.select("sls_cust_id", F.col("sls_order_dt").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("sls_cust_id").orderBy("day"))
    ends = [F.least(F.date_add("day", n), "next") for n in days]
    names = [f"customers_{n}d" for n in days]

    def step(day, changes: list[int]):
        return F.struct(day.alias("day"), *[F.lit(c).alias(n) for c, n in zip(changes, names, strict=True)], F.lit(max(changes) > 0).alias("ordered"))

    steps = [step(F.col("day"), [1] * len(days))] + [step(end, [-(i == j) for j in range(len(days))]) for i, end in enumerate(ends)]
    changes = visits.withColumn("next", following).select(F.explode(F.array(*steps)).alias("s")).select("s.*")
    daily = changes.groupBy("day").agg(*[F.sum(n).alias(n) for n in names], F.max("ordered").alias("ordered"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(F.col("day").alias("order_date"), "ordered", *[F.sum(n).over(upto).alias(n) for n in names])
    return running.where("ordered").drop("ordered")


def delivery_report(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines, late lines and the median and 95th percentile of shipping days per order month and country.

    ``customers`` has one row per ``cst_id`` with its ``cntry``; lines of other
    customers count as N/A.  Lines without an order or ship date, or shipped
    before they were ordered, are left out.  The percentiles are exact: lines are
    counted per number of days first.
    """
    dated = sales.where("sls_ship_dt >= sls_order_dt")
    key = ["sls_cust_id", F.trunc("sls_order_dt", "month").alias("order_month"), F.datediff("sls_ship_dt", "sls_order_dt").alias("days")]
    late = F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt"))
    by_customer = dated.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), late.alias("late"))
    places = customers.select("cst_id", "cntry")
    country = F.coalesce("cntry", F.lit(UNKNOWN_CODE)).alias("country")
    by_days = by_customer.join(places, F.col("sls_cust_id") == F.col("cst_id"), "left").groupBy("order_month", country, "days").agg(
        F.sum("n").alias("n"), F.sum("late").alias("late")
    )
    group = Window.partitionBy("order_month", "country")
    counted = by_days.withColumns({"upto": F.sum("n").over(group.orderBy("days")), "all": F.sum("n").over(group)})

    def least_days(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("days")))

    return counted.groupBy("order_month", "country").agg(
        F.sum("n").alias("order_lines"), F.sum("late").alias("late_lines"), least_days(50).alias("median_days"), least_days(95).alias("p95_days")
    )


def unusual_days(sales: DataFrame) -> DataFrame:
    """Days on which a product's revenue leaves its usual range, with that range and the median.

    The range comes from the quartiles of the product's days with sales in the
    90 days before, so earlier extreme days hardly widen it.  The spread is the
    quartile range or the median, whichever is larger: a product that mostly
    sells one piece a day may also sell two.  Products with
    fewer than 10 such days have no usual range yet.  Lines without a product key
    or order date are left out; NULL amounts count as 0.  Sales are added up per
    day first, so a window holds at most one row per day of a product.
    """
    daily = sales.where((F.col("sls_prd_key") != "") & F.col("sls_order_dt").isNotNull()).groupBy("sls_prd_key", "sls_order_dt").agg(
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("revenue")
    )
    before = Window.partitionBy("sls_prd_key").orderBy(F.unix_date("sls_order_dt")).rangeBetween(-USUAL_DAYS, -1)
    quartiles = F.percentile("revenue", F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)])).over(before)
    known = daily.withColumns({"q": quartiles, "days": F.count(F.lit(1)).over(before)}).where(F.col("days") >= LEAST_DAYS)
    margin = F.greatest(F.col("q")[2] - F.col("q")[0], F.col("q")[1]) * SPREADS
    ranged = known.select(
        "sls_prd_key", "sls_order_dt", "revenue", (F.col("q")[0] - margin).alias("usual_from"),
        F.col("q")[1].alias("median_revenue"), (F.col("q")[2] + margin).alias("usual_to"),
    )
    return ranged.where("revenue NOT BETWEEN usual_from AND usual_to")
