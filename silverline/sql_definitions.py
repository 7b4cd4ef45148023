"""Plain-SQL statements of what several jobs compute, for cross-checking.

Each constant is a standalone query over the input tables registered as views
under their own names (``crm_cust_info``, ``extract_lines`` and so on), in a
portable dialect (it runs on DuckDB).  The tests run the Spark job and the
statement over the same small tables and compare the rows.  They restate the
rules independently of the DataFrame code: windows, ``NOT IN`` and ``CASE``
instead of the joins and expressions the jobs use.
"""

from __future__ import annotations

from .schemas import SILVER, SOURCE_BY_NAME, SOURCES, TEXT_LIMIT

# Decoding of raw codes after trimming spaces and upper-casing.
_MARITAL = "CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END"
_GENDER = "CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END"
_LINE = (
    "CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' "
    "WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END"
)
_SALES_COLS = (
    "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, "
    "sls_sales, sls_quantity, sls_price"
)


def _int_date(col: str) -> str:
    return (
        f"CASE WHEN {col} = 0 OR length(CAST({col} AS VARCHAR)) <> 8 THEN NULL "
        f"ELSE CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


_NEW_SALES = (
    "CASE WHEN sls_sales IS NULL OR sls_sales <= 0 "
    "OR (sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) "
    "AND sls_quantity > 0 AND sls_price > 0) "
    "THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END"
)
_NEW_PRICE = (
    "CAST(CASE WHEN sls_price IS NULL OR sls_price = 0 "
    "THEN round(CAST(sls_sales AS DOUBLE) / NULLIF(sls_quantity, 0), 4) "
    "WHEN sls_price < 0 THEN abs(CAST(sls_price AS BIGINT)) ELSE sls_price END AS DECIMAL(14,4))"
)
_BAD_AMOUNT = (
    "(sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price OR sls_sales <= 0 OR sls_quantity <= 0 "
    "OR sls_price <= 0 OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL)"
)

NEWEST_CUSTOMER_RECORDS = f"""
WITH newest AS (SELECT cst_id, max(cst_create_date) AS d FROM crm_cust_info GROUP BY cst_id)
SELECT c.* FROM crm_cust_info c JOIN newest n ON c.cst_id IS NOT DISTINCT FROM n.cst_id
WHERE c.cst_create_date IS NOT DISTINCT FROM n.d
"""

SILVER_CUSTOMERS = f"""
WITH kept AS ({NEWEST_CUSTOMER_RECORDS}),
valid AS (SELECT * FROM kept WHERE cst_id <> 0)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       {_MARITAL} AS cst_marital_status, {_GENDER} AS cst_gndr, cst_create_date
FROM valid
"""

_END_ORDER = "ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST"

SILVER_PRODUCTS = f"""
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_key, substr(prd_key, 7) AS prd_key,
       prd_nm, prd_cost, {_LINE} AS prd_line, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key {_END_ORDER}) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info
"""

SILVER_SALES = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date('sls_order_dt')} AS sls_order_dt, {_int_date('sls_ship_dt')} AS sls_ship_dt,
       {_int_date('sls_due_dt')} AS sls_due_dt,
       CAST({_NEW_SALES} AS INTEGER) AS sls_sales, sls_quantity,
       CAST(round({_NEW_PRICE}, 0) AS INTEGER) AS sls_price
FROM crm_sales_details
"""

VALID_CUSTOMER_IDS = "SELECT * FROM crm_cust_info WHERE cst_id <> 0"
PADDED_FIRST_NAMES = "SELECT cst_firstname FROM crm_cust_info WHERE cst_firstname <> trim(cst_firstname, ' ')"
PADDED_PRODUCT_NAMES = "SELECT prd_nm FROM crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')"
PADDED_ORDER_NUMBERS = "SELECT sls_ord_num FROM crm_sales_details WHERE sls_ord_num <> trim(sls_ord_num, ' ')"
NEGATIVE_OR_MISSING_COSTS = "SELECT prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"
BAD_PRODUCT_DATES = (
    "SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt OR prd_start_dt IS NULL OR prd_end_dt IS NULL"
)
MALFORMED_ORDER_DATES = (
    "SELECT NULLIF(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details "
    "WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8"
)
DATES_OUT_OF_ORDER = "SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
ORPHAN_CUSTOMER_SALES = (
    f"SELECT sls_cust_id FROM crm_sales_details WHERE sls_cust_id NOT IN (SELECT cst_id FROM ({SILVER_CUSTOMERS}))"
)
PRODUCTS_WITH_CATEGORY = f"SELECT * FROM ({SILVER_PRODUCTS}) WHERE cat_key IN (SELECT id FROM erp_px_cat_g1v2)"
PRODUCTS_WITHOUT_CATEGORY = (
    f"SELECT * FROM ({SILVER_PRODUCTS}) "
    "WHERE cat_key IS NULL OR cat_key NOT IN (SELECT id FROM erp_px_cat_g1v2 WHERE id IS NOT NULL)"
)
SOLD_PRODUCTS = f"SELECT * FROM ({SILVER_PRODUCTS}) WHERE prd_key IN (SELECT sls_prd_key FROM crm_sales_details)"
SALES_OF_UNKNOWN_PRODUCTS = (
    "SELECT * FROM crm_sales_details WHERE sls_prd_key IS NULL OR sls_prd_key NOT IN "
    "(SELECT substr(prd_key, 7) FROM crm_prd_info WHERE prd_key IS NOT NULL)"
)
CUSTOMER_KEY_VIOLATIONS = (
    "SELECT cst_id, count(*) AS unique_id FROM crm_cust_info GROUP BY cst_id "
    "HAVING count(*) > 1 OR cst_id IS NULL OR cst_id = 0"
)
PRODUCT_KEY_VIOLATIONS = (
    "SELECT prd_id, count(*) AS unique_id FROM crm_prd_info GROUP BY prd_id "
    "HAVING count(*) > 1 OR prd_id IS NULL OR prd_id = 0"
)
GENDER_CODES = "SELECT DISTINCT cst_gndr FROM crm_cust_info"
PRODUCT_LINE_CODES = "SELECT DISTINCT prd_line FROM crm_prd_info"
INCONSISTENT_AMOUNTS = f"""
SELECT DISTINCT sls_sales, sls_quantity, sls_price, {_NEW_SALES} AS new_sls_sales, {_NEW_PRICE} AS new_sls_price
FROM crm_sales_details WHERE {_BAD_AMOUNT}
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
"""
REPEATED_SALES_LINES = (
    f"SELECT {_SALES_COLS}, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1"
)
ERP_CODE_COUNTS = """
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS value, count(*) AS row_count
FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM erp_loc_a101 GROUP BY cntry
"""
REPAIRED_AMOUNTS = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       {_NEW_SALES} AS sls_sales, sls_quantity, sls_price FROM crm_sales_details
"""
REPAIRED_PRICES = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, {_NEW_PRICE} AS sls_price FROM crm_sales_details
"""
TRIMMED_NAMES = (
    "SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname, "
    "cst_marital_status, cst_gndr, cst_create_date FROM crm_cust_info"
)
DECODED_MARITAL_STATUS = (
    f"SELECT cst_id, cst_key, cst_firstname, cst_lastname, {_MARITAL} AS cst_marital_status, cst_gndr, "
    "cst_create_date FROM crm_cust_info"
)
DECODED_GENDER = (
    f"SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, {_GENDER} AS cst_gndr, "
    "cst_create_date FROM crm_cust_info"
)
DECODED_PRODUCT_LINE = (
    f"SELECT prd_id, prd_key, prd_nm, prd_cost, {_LINE} AS prd_line, prd_start_dt, prd_end_dt FROM crm_prd_info"
)
CATEGORY_KEYS = "SELECT prd_id, prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_key FROM crm_prd_info"
SHORT_PRODUCT_KEYS = "SELECT prd_id, prd_key, substr(prd_key, 7) AS short_key FROM crm_prd_info"
PARSED_SALES_DATES = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, {_int_date('sls_order_dt')} AS sls_order_dt,
       {_int_date('sls_ship_dt')} AS sls_ship_dt, {_int_date('sls_due_dt')} AS sls_due_dt,
       sls_sales, sls_quantity, sls_price FROM crm_sales_details
"""
REBUILT_VALIDITY_END = f"""
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key {_END_ORDER}) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info
"""
VALIDITY_PREVIEW = f"""
SELECT prd_id, prd_key, prd_nm, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key {_END_ORDER}) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info WHERE prd_key IN ('PT-WH-WH-H000000-00', 'PT-WH-WH-H000000')
"""
SALES_WITH_PRODUCT_VERSION = f"""
WITH s AS ({SILVER_SALES}), p AS ({SILVER_PRODUCTS})
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales,
       p.prd_id, p.cat_key, p.prd_nm, p.prd_cost
FROM s LEFT JOIN p ON s.sls_prd_key = p.prd_key AND p.prd_start_dt <= s.sls_order_dt
     AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
"""


def _coerced(i: int, name: str, type_name: str) -> str:
    raw = f"coalesce(f[{i}], '')"
    if type_name in ("int", "bigint"):
        sql_type = "INTEGER"
        value = f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({raw} AS {sql_type}), 0) ELSE 0 END"
    elif type_name == "date":
        value = f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({raw} AS DATE) END"
    else:
        value = f"substr({raw}, 1, {TEXT_LIMIT})"
    cast = {"int": "INTEGER", "bigint": "BIGINT", "date": "DATE"}.get(type_name, "VARCHAR")
    return f"CAST(CASE WHEN {raw} = '\\N' THEN NULL ELSE {value} END AS {cast}) AS {name}"


def coerced_source_lines(source: str, keep: str = "file_path, line_no", latest_batch: bool = False) -> str:
    """SQL typing every data line of one source with its bronze columns (optionally the newest batch only)."""
    schema = SOURCE_BY_NAME[source].schema
    cols = ", ".join(
        _coerced(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)
    )
    where = f"line_no > 1 AND split_part(file_path, '/', 3) = '{source}'"
    if latest_batch:
        where += (
            " AND split_part(file_path, '/', 4) = (SELECT max(split_part(file_path, '/', 4)) FROM extract_lines "
            f"WHERE split_part(file_path, '/', 3) = '{source}')"
        )
    select_keep = f"{keep}, " if keep else ""
    return (
        f"SELECT {select_keep}{cols} FROM (SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS f "
        f"FROM extract_lines WHERE {where})"
    )


COERCED_PRODUCT_LINES = coerced_source_lines("prd_info")
NEWEST_BATCH_ROWS = {
    table: coerced_source_lines(src, keep="", latest_batch=True)
    for table, src in (
        ("crm_cust_info", "cust_info"),
        ("crm_prd_info", "prd_info"),
        ("crm_sales_details", "sales_details"),
        ("erp_cust_az12", "cust_az12"),
        ("erp_loc_a101", "loc_a101"),
        ("erp_px_cat_g1v2", "px_cat_g1v2"),
    )
}

_CLEAN_CATEGORY = "trim({0}, ' ' || chr(9) || chr(13) || chr(10))"
SALES_BY_CATEGORY_MONTH = f"""
WITH s AS ({SILVER_SALES}), p AS ({SILVER_PRODUCTS}),
k AS (SELECT prd_key, min(cat_key) AS cat_key FROM p WHERE prd_key IS NOT NULL GROUP BY prd_key),
c AS (SELECT {_CLEAN_CATEGORY.format('id')} AS id, min({_CLEAN_CATEGORY.format('cat')}) AS cat,
             min({_CLEAN_CATEGORY.format('subcat')}) AS subcat
      FROM erp_px_cat_g1v2 GROUP BY 1)
SELECT CAST(date_trunc('month', s.sls_order_dt) AS DATE) AS order_month, k.cat_key, c.cat, c.subcat,
       count(*) AS order_lines, count(DISTINCT s.sls_ord_num) AS orders,
       CAST(sum(s.sls_quantity) AS BIGINT) AS quantity, CAST(sum(s.sls_sales) AS BIGINT) AS revenue
FROM s LEFT JOIN k ON s.sls_prd_key = k.prd_key LEFT JOIN c ON k.cat_key = c.id
GROUP BY ALL
"""


def _clean(column: str) -> str:
    return _CLEAN_CATEGORY.format(column)


def _customer_number(column: str) -> str:
    return f"nullif(regexp_replace(replace(upper({_clean(column)}), '-', ''), '^LG', ''), '')"


_ERP_CUSTOMERS = f"""
SELECT {_customer_number('cid')} AS cid,
       CASE WHEN bdate = DATE '1900-01-01' OR bdate > current_date THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper({_clean('gen')}) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper({_clean('gen')}) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen
FROM erp_cust_az12
"""
_ERP_LOCATIONS = f"""
SELECT {_customer_number('cid')} AS cid,
       CASE WHEN coalesce({_clean('cntry')}, '') = '' THEN 'N/A'
            ELSE coalesce(n.name, {_clean('cntry')}) END AS cntry
FROM erp_loc_a101 LEFT JOIN (VALUES
    ('DE', 'Germany'), ('US', 'United States'), ('USA', 'United States'), ('FR', 'France'), ('CA', 'Canada'),
    ('AU', 'Australia'), ('UK', 'United Kingdom'), ('NL', 'Netherlands'), ('ES', 'Spain'), ('JP', 'Japan'),
    ('GERMANY', 'Germany'), ('UNITED STATES', 'United States'), ('FRANCE', 'France'), ('CANADA', 'Canada'),
    ('AUSTRALIA', 'Australia'), ('UNITED KINGDOM', 'United Kingdom'), ('NETHERLANDS', 'Netherlands'),
    ('SPAIN', 'Spain'), ('JAPAN', 'Japan')) n(code, name) ON upper({_clean('cntry')}) = n.code
"""
CLEANSED_ERP_ROWS = f"""
SELECT 'erp_cust_az12' AS table_name, cid, bdate, gen, NULL AS cntry,
       NULL AS id, NULL AS cat, NULL AS subcat, NULL AS maintenance FROM ({_ERP_CUSTOMERS})
UNION ALL SELECT 'erp_loc_a101', cid, NULL, NULL, cntry, NULL, NULL, NULL, NULL FROM ({_ERP_LOCATIONS})
UNION ALL SELECT 'erp_px_cat_g1v2', NULL, NULL, NULL, NULL, {_clean('id')}, {_clean('cat')}, {_clean('subcat')},
       {_clean('maintenance')} FROM erp_px_cat_g1v2
"""
CUSTOMERS_WITH_ERP_DATA = f"""
WITH p AS (SELECT cid, CASE WHEN count(DISTINCT bdate) = 1 THEN min(bdate) END AS bdate,
                  CASE WHEN count(DISTINCT nullif(gen, 'N/A')) = 1 THEN min(nullif(gen, 'N/A')) END AS gen
           FROM ({_ERP_CUSTOMERS}) GROUP BY cid),
l AS (SELECT cid, CASE WHEN count(DISTINCT nullif(cntry, 'N/A')) = 1 THEN min(nullif(cntry, 'N/A')) END AS cntry
      FROM ({_ERP_LOCATIONS}) GROUP BY cid)
SELECT c.*, p.bdate, coalesce(p.gen, 'N/A') AS erp_gen, coalesce(l.cntry, 'N/A') AS cntry
FROM ({SILVER_CUSTOMERS}) c LEFT JOIN p ON {_customer_number('c.cst_key')} = p.cid
     LEFT JOIN l ON {_customer_number('c.cst_key')} = l.cid
"""


def _greatest(columns: str) -> str:
    return "ORDER BY " + ", ".join(f"{c} DESC NULLS LAST" for c in columns.split())


_CUSTOMER_STATE = "cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr"
CUSTOMER_HISTORY = f"""
WITH raw AS (SELECT * FROM crm_cust_info UNION ALL {coerced_source_lines('cust_info', keep='')}),
tidy AS (SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
                {_MARITAL} AS cst_marital_status, {_GENDER} AS cst_gndr, cst_create_date FROM raw WHERE cst_id <> 0),
one AS (SELECT * FROM tidy QUALIFY row_number() OVER (PARTITION BY cst_id, cst_create_date
        {_greatest(_CUSTOMER_STATE.replace(',', ''))}) = 1),
changed AS (SELECT * FROM one QUALIFY row({_CUSTOMER_STATE}) IS DISTINCT FROM lag(row({_CUSTOMER_STATE}))
            OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST))
SELECT cst_id, {_CUSTOMER_STATE}, cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) - INTERVAL 1 DAY
            AS DATE) AS valid_to
FROM changed
"""
GOLD_SALES = f"""
WITH c AS (SELECT * FROM ({SILVER_CUSTOMERS}) QUALIFY row_number() OVER (PARTITION BY cst_id
           {_greatest(_CUSTOMER_STATE.replace(',', '') + ' cst_create_date')}) = 1),
u AS (SELECT * EXCLUDE (prd_end_dt) FROM ({SILVER_PRODUCTS}) WHERE prd_key <> '' AND prd_start_dt IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY prd_key, prd_start_dt
      {_greatest('prd_id cat_key prd_nm prd_cost prd_line')}) = 1),
p AS (SELECT *, CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt) - INTERVAL 1 DAY AS DATE)
      AS prd_end_dt FROM u)
SELECT s.*, c.*, p.* FROM ({SILVER_SALES}) s LEFT JOIN c ON s.sls_cust_id = c.cst_id
LEFT JOIN p ON s.sls_prd_key = p.prd_key AND p.prd_start_dt <= s.sls_order_dt
     AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
"""
MARGIN_BY_VERSION = f"""
WITH t AS (SELECT sls_prd_key, prd_start_dt, CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS quantity,
                  CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, max(prd_cost) AS unit
           FROM ({GOLD_SALES}) GROUP BY sls_prd_key, prd_start_dt)
SELECT sls_prd_key, prd_start_dt, quantity, revenue, CASE WHEN unit >= 0 THEN quantity * unit END AS cost,
       revenue - CASE WHEN unit >= 0 THEN quantity * unit END AS margin FROM t
"""
PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT trim(sls_ord_num, ' ') AS o, sls_prd_key AS p FROM crm_sales_details
           WHERE trim(sls_ord_num, ' ') <> '' AND sls_prd_key <> ''),
n AS (SELECT p, count(*) AS k FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together, na.k AS orders_a, nb.k AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT o) FROM b) / (na.k * nb.k) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN n na ON na.p = x.p JOIN n nb ON nb.p = y.p
GROUP BY x.p, y.p, na.k, nb.k
"""
COHORT_RETENTION = f"""
WITH s AS (SELECT sls_cust_id AS c, date_trunc('month', sls_order_dt) AS m, sls_sales AS r FROM ({SILVER_SALES})
           WHERE sls_order_dt IS NOT NULL AND sls_cust_id <> 0),
f AS (SELECT c, min(m) AS first_month FROM s GROUP BY c),
n AS (SELECT first_month, count(*) AS size FROM f GROUP BY first_month)
SELECT CAST(f.first_month AS DATE) AS cohort_month,
       CAST(date_diff('month', f.first_month, s.m) AS INTEGER) AS month_offset, count(DISTINCT s.c) AS customers,
       count(DISTINCT s.c) / CAST(n.size AS DOUBLE) AS retention, CAST(coalesce(sum(s.r), 0) AS BIGINT) AS revenue
FROM s JOIN f ON s.c = f.c JOIN n ON n.first_month = f.first_month
GROUP BY f.first_month, s.m, n.size
"""
DAILY_REVENUE = f"""
WITH c AS (SELECT {_clean('id')} AS id, {_clean('cat')} AS cat FROM erp_px_cat_g1v2),
k AS (SELECT p.prd_key, min(c.cat) AS cat FROM ({SILVER_PRODUCTS}) p JOIN c ON p.cat_key = c.id
      WHERE p.prd_key <> '' AND c.id <> '' AND c.cat <> '' GROUP BY p.prd_key)
SELECT s.sls_order_dt AS order_date, coalesce(k.cat, 'N/A') AS category,
       CAST(coalesce(sum(s.sls_sales), 0) AS BIGINT) AS revenue
FROM ({SILVER_SALES}) s LEFT JOIN k ON s.sls_prd_key = k.prd_key GROUP BY 1, 2
"""

_CUSTOMERS_ONCE = f"""
SELECT * FROM ({CUSTOMERS_WITH_ERP_DATA}) QUALIFY row_number() OVER (PARTITION BY cst_id
{_greatest(_CUSTOMER_STATE.replace(',', '') + ' cst_create_date')}) = 1
"""
CUSTOMER_REPORT = f"""
WITH s AS (SELECT sls_cust_id, min(sls_order_dt) AS a, max(sls_order_dt) AS b,
                  count(DISTINCT nullif(trim(sls_ord_num, ' '), '')) AS o, count(DISTINCT nullif(sls_prd_key, '')) AS p,
                  sum(sls_quantity) AS q, sum(sls_sales) AS r FROM ({SILVER_SALES}) GROUP BY sls_cust_id)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_gndr, bdate, cntry, a, b, coalesce(o, 0), coalesce(p, 0),
       CAST(coalesce(q, 0) AS BIGINT), CAST(coalesce(r, 0) AS BIGINT), rank() OVER (ORDER BY coalesce(r, 0) DESC)
FROM ({_CUSTOMERS_ONCE}) LEFT JOIN s ON cst_id = sls_cust_id
"""


def _letter_pairs(column: str) -> str:
    padded = f"(' ' || lower({column}) || ' ')"
    return (f"CASE WHEN {column} <> '' THEN list_transform(range(1, length({padded})), lambda i: substr({padded}, i, 2)) "
            "ELSE CAST([] AS VARCHAR[]) END")


SIMILAR_CUSTOMERS = f"""
WITH c AS (SELECT cst_id, bdate, list_distinct({_letter_pairs('cst_firstname')} || {_letter_pairs('cst_lastname')}) AS p
           FROM ({_CUSTOMERS_ONCE}) WHERE bdate IS NOT NULL),
m AS (SELECT a.cst_id AS x, b.cst_id AS y, a.bdate, len(list_intersect(a.p, b.p)) AS k, len(a.p) + len(b.p) AS n
      FROM c a JOIN c b ON a.bdate = b.bdate AND a.cst_id < b.cst_id)
SELECT x, y, bdate, CAST(k AS DOUBLE) / (n - k) AS similarity FROM m WHERE n > k AND 2 * k >= n - k
"""
DELIVERY_REPORT = f"""
WITH s AS (SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS m, coalesce(cntry, 'N/A') AS c,
                  sls_ship_dt - sls_order_dt AS d, coalesce(sls_ship_dt > sls_due_dt, false) AS late
           FROM ({SILVER_SALES}) LEFT JOIN ({_CUSTOMERS_ONCE}) ON cst_id = sls_cust_id WHERE sls_ship_dt >= sls_order_dt),
w AS (SELECT *, count(*) OVER (PARTITION BY m, c ORDER BY d) AS upto, count(*) OVER (PARTITION BY m, c) AS n FROM s)
SELECT m, c, count(*), count(*) FILTER (late), CAST(min(d) FILTER (2 * upto >= n) AS INTEGER),
       CAST(min(d) FILTER (100 * upto >= 95 * n) AS INTEGER) FROM w GROUP BY m, c
"""
ACTIVE_CUSTOMERS = f"""
WITH s AS (SELECT DISTINCT sls_cust_id AS c, sls_order_dt AS d FROM ({SILVER_SALES})
           WHERE sls_order_dt IS NOT NULL AND sls_cust_id <> 0),
t AS (SELECT DISTINCT d AS day FROM s)
SELECT day, count(DISTINCT c) FILTER (d = day), count(DISTINCT c) FILTER (d >= day - 6),
       count(DISTINCT c) FILTER (d >= day - 29), count(DISTINCT c)
FROM t JOIN s ON s.d BETWEEN t.day - 364 AND t.day GROUP BY day
"""
UNUSUAL_REVENUE_DAYS = f"""
WITH d AS (SELECT sls_prd_key AS p, sls_order_dt AS d, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS r FROM ({SILVER_SALES})
           WHERE sls_prd_key <> '' AND sls_order_dt IS NOT NULL GROUP BY p, d),
q AS (SELECT a.p, a.d, a.r, quantile_cont(b.r, 0.25) AS low, quantile_cont(b.r, 0.5) AS mid, quantile_cont(b.r, 0.75) AS high
      FROM d a JOIN d b ON a.p = b.p AND b.d BETWEEN a.d - 90 AND a.d - 1 GROUP BY a.p, a.d, a.r HAVING count(*) >= 10)
SELECT p, d, r, low - 3 * greatest(high - low, mid), mid, high + 3 * greatest(high - low, mid) FROM q
WHERE r < low - 3 * greatest(high - low, mid) OR r > high + 3 * greatest(high - low, mid)
"""


def _column_values() -> str:
    """The distinct values of every silver column, named by table, column and kind of value."""
    rows = {
        "crm_cust_info": SILVER_CUSTOMERS, "crm_prd_info": SILVER_PRODUCTS, "crm_sales_details": SILVER_SALES,
        "erp_cust_az12": _ERP_CUSTOMERS, "erp_loc_a101": _ERP_LOCATIONS,
        "erp_px_cat_g1v2": "SELECT " + ", ".join(f"{_clean(c)} AS {c}" for c in ("id", "cat", "subcat", "maintenance")) + " FROM erp_px_cat_g1v2",
    }
    kinds = {"string": "text", "date": "date"}
    return " UNION ALL ".join(
        f"SELECT DISTINCT '{table}' AS t, '{f.name}' AS c, '{kinds.get(f.dataType.simpleString(), 'number')}' AS k, "
        f"CAST({f.name} AS VARCHAR) AS v FROM ({rows[table]}) WHERE CAST({f.name} AS VARCHAR) <> ''"
        for table, schema in SILVER.items() for f in schema.fields
    )


COLUMN_LINKS = f"""
WITH v AS MATERIALIZED ({_column_values()}), n AS (SELECT t, c, count(*) AS n FROM v GROUP BY t, c)
SELECT a.t, a.c, b.t, b.c, n.n, count(*), CAST(count(*) AS DOUBLE) / n.n
FROM v a JOIN v b ON a.k = b.k AND a.v = b.v AND (a.t <> b.t OR a.c <> b.c) JOIN n ON n.t = a.t AND n.c = a.c
GROUP BY a.t, a.c, b.t, b.c, n.n
"""


def _changes_of(table: str, source: str, columns: list[str]) -> str:
    row = "CAST(row(" + ", ".join(columns) + ") AS VARCHAR)"
    date = "try_cast(split_part(file_path, '/', 4) AS DATE)"
    return f"""
SELECT * FROM (WITH b AS (SELECT d, row_number() OVER (ORDER BY d) AS version FROM (SELECT DISTINCT {date} AS d FROM extract_lines
                       WHERE split_part(file_path, '/', 3) = '{source}') WHERE d IS NOT NULL),
r AS (SELECT 0 AS version, {columns[0]} AS k, {row} AS x FROM {table}
      UNION ALL SELECT b.version, {columns[0]}, {row} FROM ({coerced_source_lines(source, keep='file_path')}) JOIN b ON b.d = {date}),
s AS (SELECT version, CAST(k AS VARCHAR) AS k, list_sort(list(DISTINCT x)) AS x FROM r GROUP BY version, k),
old AS (SELECT b.d, s.k, s.x FROM b JOIN s ON s.version = b.version - 1), new AS (SELECT b.d, s.k, s.x FROM b JOIN s ON s.version = b.version)
SELECT '{table}' AS table_name, coalesce(new.d, old.d) AS batch_date, coalesce(new.k, old.k) AS record_key,
       CASE WHEN old.x IS NULL THEN 'added' WHEN new.x IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new FULL JOIN old ON new.d = old.d AND new.k IS NOT DISTINCT FROM old.k WHERE new.x IS DISTINCT FROM old.x)
"""


REFRESH_CHANGES = " UNION ALL ".join(_changes_of(s.table, s.name, s.schema.fieldNames()) for s in SOURCES)
HELD_SALES_LINES = f"""
WITH k AS (SELECT cst_id, min(t) AS since FROM (SELECT cst_id, TIMESTAMPTZ '1900-01-01 00:00:00+00' AS t FROM crm_cust_info
           UNION ALL SELECT cst_id, landed_at FROM ({coerced_source_lines('cust_info', keep='landed_at')})) GROUP BY cst_id),
s AS (SELECT {_SALES_COLS}, CAST(NULL AS TIMESTAMPTZ) AS arrived_at FROM crm_sales_details
      UNION ALL SELECT {_SALES_COLS}, landed_at FROM ({coerced_source_lines('sales_details', keep='landed_at')}))
SELECT s.*, k.since AS released_at FROM s LEFT JOIN k ON k.cst_id = s.sls_cust_id
WHERE s.sls_cust_id <> 0 AND (k.since IS NULL OR k.since > coalesce(s.arrived_at, TIMESTAMPTZ '1900-01-01 00:00:00+00'))
"""
