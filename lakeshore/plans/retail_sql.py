"""Reference SQL (DuckDB dialect) for the retail queries, used as tests.

Each constant states what one query returns, over views named after the
input tables (`customer_files`, `invoice_files`). They recompute the fact
and the current customers from the landed text independently of the Spark
code: typing by the same text shapes, day-first dates, the same winner per
line key, exact decimal money.
"""

# The invoice fact (type 1) and the current customer names, as CTEs.
RETAIL_BASE_CTES = r"""
WITH inv_text AS (
    SELECT nullif(InvoiceNo, '') AS ino, nullif(StockCode, '') AS sc, nullif(Description, '') AS des,
           nullif(Quantity, '') AS q, nullif(InvoiceDate, '') AS idt, nullif(UnitPrice, '') AS up,
           nullif(CustomerID, '') AS cid, nullif(Country, '') AS ctry, source_file, arrived_at
    FROM invoice_files
), inv_typed AS (
    SELECT CASE WHEN regexp_matches(ino, '^[+-]?[0-9]+$') THEN try_cast(ino AS INTEGER) END AS invoice_no,
           sc AS stock_code, des AS description,
           CASE WHEN regexp_matches(q, '^[+-]?[0-9]+$') THEN try_cast(q AS INTEGER) END AS quantity,
           CASE WHEN regexp_matches(idt, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}\.[0-9]{2}$')
                THEN CAST(try_strptime(idt, '%d-%m-%Y %H.%M') AS DATE) END AS invoice_date,
           CASE WHEN regexp_matches(up, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN try_cast(up AS DOUBLE) END AS unit_price,
           CASE WHEN regexp_matches(cid, '^[+-]?[0-9]+$') THEN try_cast(cid AS INTEGER) END AS customer_id,
           ctry AS country, source_file, arrived_at
    FROM inv_text
), inv_silver AS (
    SELECT *, CAST(year(invoice_date) AS INTEGER) AS invoice_year,
           CAST(month(invoice_date) AS INTEGER) AS invoice_month
    FROM inv_typed WHERE invoice_no IS NOT NULL AND quantity > 0
), fact AS (
    SELECT * FROM inv_silver
    QUALIFY row_number() OVER (
        PARTITION BY invoice_no, stock_code, invoice_date
        ORDER BY arrived_at DESC, source_file DESC, quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST, description DESC NULLS LAST,
                 customer_id DESC NULLS LAST, country DESC NULLS LAST) = 1
), cust_silver AS (
    SELECT CASE WHEN regexp_matches(nullif(CustomerID, ''), '^[+-]?[0-9]+$')
                THEN try_cast(CustomerID AS INTEGER) END AS customer_id,
           nullif(CustomerName, '') AS customer_name, source_file, arrived_at
    FROM customer_files
), cust_known AS (
    SELECT * FROM cust_silver WHERE customer_id IS NOT NULL
), current_customers AS (
    SELECT customer_id, max(customer_name) AS customer_name FROM cust_known
    GROUP BY customer_id, arrived_at, source_file
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY arrived_at DESC, source_file DESC) = 1
)
"""

_AMOUNT = "quantity * CAST(unit_price AS DECIMAL(22,8))"

RETAIL_DAILY_SALES_SQL = RETAIL_BASE_CTES + f"""
SELECT country, invoice_year, invoice_month, invoice_date,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS total_sales
FROM fact WHERE invoice_year = 2022 AND country = 'United Kingdom'
GROUP BY ALL
"""

DAILY_SALES_ALL_COUNTRIES_SQL = RETAIL_BASE_CTES + f"""
SELECT country, invoice_year, invoice_month, invoice_date,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS total_sales, count(*) AS line_count
FROM fact WHERE invoice_date IS NOT NULL
GROUP BY ALL
"""

CUSTOMER_COUNTRY_SETS_SQL = RETAIL_BASE_CTES + """
SELECT customer_id,
       list_sort(coalesce(list(DISTINCT country) FILTER (WHERE country IS NOT NULL), [])) AS countries,
       CAST(len(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS INTEGER) AS n_countries
FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MONTHLY_SALES_PIVOT_SQL = RETAIL_BASE_CTES + f"""
SELECT invoice_year, invoice_month,
  CAST(round(sum({_AMOUNT}) FILTER (WHERE country = 'United Kingdom'), 2) AS DOUBLE) AS uk,
  CAST(round(sum({_AMOUNT}) FILTER (WHERE country = 'Germany'), 2) AS DOUBLE) AS germany,
  CAST(round(sum({_AMOUNT}) FILTER (WHERE country = 'France'), 2) AS DOUBLE) AS france,
  CAST(round(sum({_AMOUNT}) FILTER (WHERE country = 'EIRE'), 2) AS DOUBLE) AS eire
FROM fact WHERE invoice_date IS NOT NULL AND country IN ('United Kingdom', 'Germany', 'France', 'EIRE')
GROUP BY invoice_year, invoice_month
"""

STOCK_SALES_RANK_SQL = RETAIL_BASE_CTES + """
, totals AS (
    SELECT country, stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM fact WHERE country IS NOT NULL GROUP BY country, stock_code
)
SELECT * FROM (
    SELECT country, stock_code, total_quantity,
           CAST(row_number() OVER (PARTITION BY country ORDER BY total_quantity DESC, stock_code ASC NULLS FIRST) AS INTEGER) AS row_num,
           CAST(rank() OVER (PARTITION BY country ORDER BY total_quantity DESC) AS INTEGER) AS rnk,
           CAST(dense_rank() OVER (PARTITION BY country ORDER BY total_quantity DESC) AS INTEGER) AS dense_rnk
    FROM totals) WHERE row_num <= 10
"""

_PURCHASES = """
, purchases AS (
    SELECT DISTINCT customer_id, invoice_no, invoice_date FROM fact
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
)
"""

CUSTOMER_PURCHASE_GAPS_SQL = RETAIL_BASE_CTES + _PURCHASES + """
SELECT customer_id, invoice_no, invoice_date,
       lag(invoice_date) OVER w AS prev_invoice_date,
       lead(invoice_date) OVER w AS next_invoice_date,
       CAST(invoice_date - lag(invoice_date) OVER w AS INTEGER) AS days_since_prev
FROM purchases
WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_no)
"""

CUSTOMER_FIRST_LAST_PURCHASE_SQL = RETAIL_BASE_CTES + _PURCHASES + """
SELECT customer_id, invoice_no, invoice_date,
       first_value(invoice_no) OVER w AS first_invoice_no,
       nth_value(invoice_no, 2) OVER w AS second_invoice_no,
       last_value(invoice_no) OVER w AS last_invoice_no
FROM purchases
WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

SALES_RUNNING_TOTAL_SQL = RETAIL_BASE_CTES + f"""
, daily AS (
    SELECT country, invoice_year, invoice_date, round(sum({_AMOUNT}), 2) AS total
    FROM fact WHERE invoice_date IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
)
SELECT country, invoice_date, CAST(total AS DOUBLE) AS total_sales,
       CAST(sum(coalesce(total, 0)) OVER (PARTITION BY country, invoice_year ORDER BY invoice_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd_sales
FROM daily
"""

COUNTRY_MONTH_GRID_SQL = RETAIL_BASE_CTES + f"""
, f AS (SELECT * FROM fact WHERE invoice_date IS NOT NULL AND country IS NOT NULL)
, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(invoice_date)),
                                  date_trunc('month', max(invoice_date)), INTERVAL 1 MONTH)) AS m FROM f
)
, countries AS (SELECT DISTINCT country FROM f)
, sales AS (
    SELECT country, invoice_year, invoice_month, round(sum({_AMOUNT}), 2) AS s FROM f GROUP BY ALL
)
SELECT c.country, CAST(year(m) AS INTEGER) AS invoice_year, CAST(month(m) AS INTEGER) AS invoice_month,
       CAST(coalesce(s.s, 0) AS DOUBLE) AS total_sales
FROM countries c, months
LEFT JOIN sales s ON s.country = c.country AND s.invoice_year = year(m) AND s.invoice_month = month(m)
"""

INVOICE_LINE_AMOUNT_SQL = RETAIL_BASE_CTES + f"""
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price,
       CAST(round({_AMOUNT}, 2) AS DECIMAL(18,2)) AS line_amount
FROM fact
"""

SQL_FUNCTION_LINE_AMOUNT_SQL = RETAIL_BASE_CTES + f"""
SELECT invoice_no, stock_code, invoice_date,
       CAST(round({_AMOUNT}, 2) AS DECIMAL(18,2)) AS line_amount
FROM fact
"""

INVOICE_STAR_ENRICH_SQL = RETAIL_BASE_CTES + """
SELECT f.invoice_no, f.stock_code, f.invoice_date, f.customer_id, f.country, c.customer_name
FROM fact f LEFT JOIN current_customers c ON f.customer_id = c.customer_id
"""

IDENTIFIED_CUSTOMER_SALES_SQL = RETAIL_BASE_CTES + f"""
SELECT f.customer_id, c.customer_name, count(*) AS lines,
       CAST(round(sum({_AMOUNT}), 2) AS DOUBLE) AS total_sales
FROM fact f JOIN current_customers c ON f.customer_id = c.customer_id
GROUP BY f.customer_id, c.customer_name
"""

CUSTOMER_INVOICE_RECONCILE_SQL = RETAIL_BASE_CTES + """
, lines AS (SELECT customer_id, count(*) AS n FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(c.customer_id, l.customer_id) AS customer_id,
       c.customer_id IS NOT NULL AS in_dimension, l.customer_id IS NOT NULL AS in_fact,
       CAST(coalesce(l.n, 0) AS BIGINT) AS lines
FROM current_customers c FULL OUTER JOIN lines l ON c.customer_id = l.customer_id
"""

ORPHAN_INVOICE_CUSTOMERS_SQL = RETAIL_BASE_CTES + """
SELECT customer_id, count(*) AS lines, min(invoice_date) AS first_invoice_date
FROM fact WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM cust_known)
GROUP BY customer_id
"""

BASKET_EXPLODE_SQL = RETAIL_BASE_CTES + """
SELECT invoice_no,
       CAST(row_number() OVER (PARTITION BY invoice_no ORDER BY stock_code) AS INTEGER) AS pos,
       stock_code
FROM (SELECT DISTINCT invoice_no, stock_code FROM fact
      WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
"""

CUSTOMER_BASKET_FLATTEN_SQL = RETAIL_BASE_CTES + """
, baskets AS (
    SELECT customer_id, invoice_no, invoice_date,
           list_sort(list(DISTINCT stock_code) FILTER (WHERE stock_code IS NOT NULL)) AS basket
    FROM fact WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, list(basket ORDER BY invoice_date, invoice_no) AS baskets,
       flatten(list(basket ORDER BY invoice_date, invoice_no)) AS all_codes
FROM baskets GROUP BY customer_id
"""

LATE_INVOICE_FILES_SQL = RETAIL_BASE_CTES + """
, files AS (
    SELECT arrived_at, source_file,
           CAST(lag(arrived_at) OVER (ORDER BY arrived_at, source_file) AS DATE) AS prev
    FROM (SELECT DISTINCT arrived_at, source_file FROM inv_typed)
)
SELECT f.source_file, f.arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE t.invoice_date < f.prev) AS late_lines,
       CAST(max(f.prev - t.invoice_date) FILTER (WHERE t.invoice_date < f.prev) AS INTEGER) AS max_days_late
FROM inv_typed t JOIN files f USING (arrived_at, source_file)
GROUP BY f.source_file, f.arrived_at
"""
