"""Retail queries against reference SQL over the sf0.01 tables."""

import pytest

from lakeshore.plans import retail, retail_analytics as ra, retail_sql as sql
from tests.oracle import assert_matches

CASES = [
    (retail.retail_daily_sales, sql.RETAIL_DAILY_SALES_SQL),
    (ra.daily_sales_all_countries, sql.DAILY_SALES_ALL_COUNTRIES_SQL),
    (ra.customer_country_sets, sql.CUSTOMER_COUNTRY_SETS_SQL),
    (ra.monthly_sales_pivot, sql.MONTHLY_SALES_PIVOT_SQL),
    (ra.stock_sales_rank, sql.STOCK_SALES_RANK_SQL),
    (ra.customer_purchase_gaps, sql.CUSTOMER_PURCHASE_GAPS_SQL),
    (ra.customer_first_last_purchase, sql.CUSTOMER_FIRST_LAST_PURCHASE_SQL),
    (ra.sales_running_total, sql.SALES_RUNNING_TOTAL_SQL),
    (ra.country_month_grid, sql.COUNTRY_MONTH_GRID_SQL),
    (ra.invoice_line_amount, sql.INVOICE_LINE_AMOUNT_SQL),
    (ra.invoice_star_enrich, sql.INVOICE_STAR_ENRICH_SQL),
    (ra.identified_customer_sales, sql.IDENTIFIED_CUSTOMER_SALES_SQL),
    (ra.customer_invoice_reconcile, sql.CUSTOMER_INVOICE_RECONCILE_SQL),
    (ra.orphan_invoice_customers, sql.ORPHAN_INVOICE_CUSTOMERS_SQL),
    (ra.basket_explode, sql.BASKET_EXPLODE_SQL),
    (ra.customer_basket_flatten, sql.CUSTOMER_BASKET_FLATTEN_SQL),
    (ra.late_invoice_files, sql.LATE_INVOICE_FILES_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, reference):
    assert_matches(query(spark, sf001), sf001, reference)
