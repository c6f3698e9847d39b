"""Reference SQL (DuckDB dialect) for the table-maintenance jobs, used as tests."""

from lakeshore.plans.retail_sql import RETAIL_BASE_CTES

MERGE_CUSTOMER_SNAPSHOT_SQL = RETAIL_BASE_CTES + """
, first_file AS (
    SELECT arrived_at, source_file FROM cust_known ORDER BY arrived_at, source_file LIMIT 1
), tgt AS (
    SELECT customer_id, customer_name FROM cust_known JOIN first_file USING (arrived_at, source_file)
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY arrived_at DESC, source_file DESC, customer_name DESC NULLS LAST) = 1
), src AS (
    SELECT customer_id, customer_name FROM cust_known
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY arrived_at DESC, source_file DESC, customer_name DESC NULLS LAST) = 1
)
SELECT coalesce(t.customer_id, s.customer_id) AS customer_id,
       CASE WHEN s.customer_id IS NOT NULL THEN s.customer_name END AS customer_name,
       CASE WHEN t.customer_id IS NOT NULL AND s.customer_id IS NOT NULL THEN 'update'
            WHEN s.customer_id IS NOT NULL THEN 'insert' ELSE 'delete' END AS action
FROM tgt t FULL OUTER JOIN src s ON t.customer_id = s.customer_id
"""

CUSTOMER_ERASURE_SQL = RETAIL_BASE_CTES + """
SELECT invoice_no, stock_code, invoice_date, customer_id, quantity FROM fact
WHERE customer_id IS NULL OR customer_id NOT IN (12346)
"""

COUNTRY_RENAME_UPDATE_SQL = RETAIL_BASE_CTES + """
SELECT invoice_no, stock_code, invoice_date, CASE WHEN country = 'EIRE' THEN 'Ireland' ELSE country END AS country
FROM fact
"""

INVOICE_YEAR_OVERWRITE_SQL = RETAIL_BASE_CTES + """
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price, customer_id, country, invoice_year FROM fact
"""

CURRENT_CUSTOMER_VIEW_SQL = RETAIL_BASE_CTES + "SELECT customer_id, customer_name FROM current_customers"

INVOICE_CONSTRAINT_CHECK_SQL = RETAIL_BASE_CTES + """
SELECT 'invoice_no_not_null' AS constraint_name, count(*) FILTER (WHERE invoice_no IS NULL) AS violations FROM inv_silver
UNION ALL
SELECT 'invoice_date_not_null', count(*) FILTER (WHERE invoice_date IS NULL) FROM inv_silver
UNION ALL
SELECT 'unit_price_non_negative', count(*) FILTER (WHERE NOT coalesce(unit_price >= 0, false)) FROM inv_silver
"""
