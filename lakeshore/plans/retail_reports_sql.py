"""Reference SQL (DuckDB dialect) for the retail reports, used as tests."""

from lakeshore.plans.retail_sql import RETAIL_BASE_CTES

FREQUENT_STOCK_PAIRS_SQL = RETAIL_BASE_CTES + """
, n AS (SELECT count(DISTINCT invoice_no) AS n FROM fact
), basket AS (SELECT DISTINCT invoice_no, stock_code FROM fact WHERE stock_code IS NOT NULL
), single AS (SELECT stock_code, count(*) AS c FROM basket GROUP BY ALL
), pair AS (
    SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS invoices
    FROM basket a JOIN basket b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL
)
SELECT stock_code_a, stock_code_b, invoices, invoices / n AS support, invoices / a.c AS confidence_ab,
       invoices / b.c AS confidence_ba, CAST(invoices AS DOUBLE) * n / (CAST(a.c AS DOUBLE) * b.c) AS lift
FROM pair, n JOIN single a ON a.stock_code = stock_code_a JOIN single b ON b.stock_code = stock_code_b
WHERE invoices * 100 >= n
"""

CUSTOMER_VALUE_REPORT_SQL = RETAIL_BASE_CTES + """
, bought AS (
    SELECT customer_id, max(invoice_date) AS last_invoice_date, count(DISTINCT invoice_no) AS invoices,
           coalesce(CAST(round(sum(quantity * CAST(unit_price AS DECIMAL(22,8))), 2) AS DOUBLE), 0) AS total_sales
    FROM fact JOIN current_customers USING (customer_id) GROUP BY ALL
), scored AS (
    SELECT *, 5 - 5 * (rank() OVER (ORDER BY last_invoice_date DESC NULLS LAST) - 1) // count(*) OVER () AS recency_score,
           5 - 5 * (rank() OVER (ORDER BY invoices DESC) - 1) // count(*) OVER () AS frequency_score,
           5 - 5 * (rank() OVER (ORDER BY total_sales DESC) - 1) // count(*) OVER () AS monetary_score
    FROM bought
)
SELECT customer_id, customer_name, last_invoice_date, coalesce(invoices, 0), coalesce(total_sales, 0),
       recency_score, frequency_score, monetary_score
FROM current_customers LEFT JOIN scored USING (customer_id)
"""

CUSTOMER_NAME_CHANGES_SQL = RETAIL_BASE_CTES + """
, changes AS (
    SELECT customer_id, arrived_at, source_file, max(customer_name) AS name FROM cust_known GROUP BY ALL
), opened AS (
    SELECT *, row_number() OVER w = 1 AS first, lag(name) OVER w IS DISTINCT FROM name AS changed
    FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY arrived_at, source_file)
)
SELECT customer_id, count(*) AS versions,
       coalesce(list(source_file ORDER BY arrived_at, source_file) FILTER (WHERE NOT first), []) AS change_files
FROM opened WHERE first OR changed GROUP BY customer_id
"""

STOCK_RETURNS_REPORT_SQL = RETAIL_BASE_CTES + """
, line AS (
    SELECT stock_code, quantity, quantity * CAST(unit_price AS DECIMAL(22,8)) AS amount FROM fact
    UNION ALL
    SELECT stock_code, quantity, amount FROM (
        SELECT *, quantity * CAST(unit_price AS DECIMAL(22,8)) AS amount FROM inv_typed WHERE invoice_no IS NOT NULL AND quantity < 0
        QUALIFY row_number() OVER (
            PARTITION BY invoice_no, stock_code, invoice_date
            ORDER BY arrived_at DESC, source_file DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                     description DESC NULLS LAST, customer_id DESC NULLS LAST, country DESC NULLS LAST) = 1)
), total AS (
    SELECT stock_code, coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS sold,
           coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS returned,
           coalesce(sum(amount) FILTER (WHERE quantity > 0), 0) AS gross, coalesce(-sum(amount) FILTER (WHERE quantity < 0), 0) AS back
    FROM line GROUP BY stock_code
)
SELECT stock_code, CAST(sold AS BIGINT), CAST(returned AS BIGINT), CASE WHEN sold > 0 THEN returned / sold END AS return_rate,
       CAST(round(gross, 2) AS DOUBLE), CAST(round(back, 2) AS DOUBLE), CAST(round(gross - back, 2) AS DOUBLE)
FROM total
"""

CUSTOMER_RETENTION_COHORTS_SQL = RETAIL_BASE_CTES + """
, bought AS (
    SELECT customer_id, date_trunc('month', invoice_date) AS m, quantity * CAST(unit_price AS DECIMAL(22,8)) AS amount,
           min(date_trunc('month', invoice_date)) OVER (PARTITION BY customer_id) AS c
    FROM fact WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
), cohort AS (SELECT c, count(DISTINCT customer_id) AS n FROM bought GROUP BY c
), grid AS (
    SELECT c, n, CAST(unnest(generate_series(CAST(c AS TIMESTAMP), (SELECT CAST(max(m) AS TIMESTAMP) FROM bought), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM cohort
)
SELECT CAST(g.c AS DATE), CAST(datediff('month', g.c, g.m) AS INTEGER), n, count(DISTINCT customer_id), count(DISTINCT customer_id) / n,
       coalesce(CAST(round(sum(amount), 2) AS DOUBLE), 0)
FROM grid g LEFT JOIN bought b ON b.c = g.c AND b.m = g.m GROUP BY g.c, g.m, n
"""
