"""Reference SQL (DuckDB dialect) for the invoice-history queries, used as tests.

Versions are the landed invoice files in (arrival, path) order; the state
at version v is the fact computed from the first v files, each key carrying
the version of the file that last wrote it.
"""

from lakeshore.plans.retail_sql import RETAIL_BASE_CTES

HISTORY_CTES = RETAIL_BASE_CTES + """
, files AS (
    SELECT arrived_at, source_file, row_number() OVER (ORDER BY arrived_at, source_file) AS v
    FROM (SELECT DISTINCT arrived_at, source_file FROM invoice_files)
), nv AS (SELECT max(v) AS n, CAST(ceil(max(v) / 2) AS BIGINT) AS half FROM files)
, hist AS (
    SELECT s.*, f.v AS _version FROM inv_silver s JOIN files f USING (arrived_at, source_file)
    QUALIFY row_number() OVER (
        PARTITION BY invoice_no, stock_code, invoice_date, f.v
        ORDER BY quantity DESC NULLS LAST, unit_price DESC NULLS LAST, description DESC NULLS LAST,
                 customer_id DESC NULLS LAST, country DESC NULLS LAST) = 1
)
"""

_STATE_AT = """
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price, customer_id, country,
       CAST(_version AS BIGINT) AS _version
FROM hist WHERE _version <= ({v})
QUALIFY row_number() OVER (PARTITION BY invoice_no, stock_code, invoice_date ORDER BY _version DESC) = 1
"""

HISTORY_AS_OF_VERSION_SQL = HISTORY_CTES + _STATE_AT.format(v="SELECT half FROM nv")

SHALLOW_CLONE_SQL = HISTORY_AS_OF_VERSION_SQL

HISTORY_AS_OF_TIMESTAMP_SQL = HISTORY_CTES + _STATE_AT.format(
    v="SELECT coalesce(max(v), 0) FROM files WHERE arrived_at <= TIMESTAMPTZ '2022-01-01 00:00:00+00'")

TABLE_HISTORY_SQL = HISTORY_CTES + """
, marked AS (
    SELECT _version, lag(_version) OVER (PARTITION BY invoice_no, stock_code, invoice_date
                                          ORDER BY _version) IS NULL AS ins
    FROM hist
)
SELECT CAST(f.v AS BIGINT) AS _version, f.arrived_at AS committed_at, f.source_file,
       count(m._version) AS rows_written, count(m._version) FILTER (WHERE m.ins) AS rows_inserted,
       count(m._version) FILTER (WHERE NOT m.ins) AS rows_updated
FROM files f LEFT JOIN marked m ON m._version = f.v
GROUP BY f.v, f.arrived_at, f.source_file
"""

RESTORE_VERSION_SQL = HISTORY_CTES + """
, at_v AS (""" + _STATE_AT.format(v="SELECT half FROM nv") + """)
, changed AS (SELECT DISTINCT invoice_no, stock_code, invoice_date FROM hist WHERE _version > (SELECT half FROM nv))
SELECT a.invoice_no, a.stock_code, a.invoice_date, a.quantity, a.unit_price, a.customer_id, a.country,
       CASE WHEN c.invoice_no IS NOT NULL OR c.stock_code IS NOT NULL OR c.invoice_date IS NOT NULL
                 OR (c.invoice_no IS NULL AND EXISTS (SELECT 1 FROM changed c2
                     WHERE c2.invoice_no IS NOT DISTINCT FROM a.invoice_no
                       AND c2.stock_code IS NOT DISTINCT FROM a.stock_code
                       AND c2.invoice_date IS NOT DISTINCT FROM a.invoice_date))
            THEN CAST((SELECT n FROM nv) + 1 AS BIGINT) ELSE a._version END AS _version
FROM at_v a LEFT JOIN changed c
  ON c.invoice_no IS NOT DISTINCT FROM a.invoice_no AND c.stock_code IS NOT DISTINCT FROM a.stock_code
 AND c.invoice_date IS NOT DISTINCT FROM a.invoice_date
"""

EXPIRE_HISTORY_SQL = HISTORY_CTES + """
, horizon AS (SELECT max(arrived_at) - INTERVAL 7 DAY AS h FROM files)
, base AS (SELECT max(v) AS b FROM files WHERE arrived_at < (SELECT h FROM horizon))
SELECT CAST(v AS BIGINT) AS _version, arrived_at AS committed_at FROM files
WHERE v >= coalesce((SELECT b FROM base), 0)
"""

DEEP_CLONE_SQL = RETAIL_BASE_CTES + """
SELECT invoice_no, stock_code, invoice_date, quantity, unit_price, customer_id, country, invoice_year
FROM fact
"""

SOFT_DELETE_SQL = RETAIL_BASE_CTES + """
SELECT invoice_no, stock_code, invoice_date, customer_id, quantity FROM fact
WHERE NOT EXISTS (SELECT 1 FROM fact d WHERE d.customer_id IN (12346)
    AND d.invoice_no IS NOT DISTINCT FROM fact.invoice_no AND d.stock_code IS NOT DISTINCT FROM fact.stock_code
    AND d.invoice_date IS NOT DISTINCT FROM fact.invoice_date)
"""

_PAYLOAD = ("quantity", "unit_price", "customer_id", "country")

INVOICE_CHANGE_FEED_SQL = HISTORY_CTES + f"""
, stepped AS (
    SELECT h.*, {", ".join(f"lag({c}) OVER w AS old_{c}" for c in _PAYLOAD)}, lag(_version) OVER w AS old_version
    FROM hist h WINDOW w AS (PARTITION BY invoice_no, stock_code, invoice_date ORDER BY _version)
)
SELECT CAST(_version AS BIGINT) AS _version, arrived_at AS committed_at,
       CASE WHEN old_version IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       invoice_no, stock_code, invoice_date, {", ".join(f"old_{c}, {c}" for c in _PAYLOAD)}
FROM stepped WHERE old_version IS NULL OR {" OR ".join(f"old_{c} IS DISTINCT FROM {c}" for c in _PAYLOAD)}
"""

DAILY_SALES_RESTATEMENTS_SQL = HISTORY_CTES + """
, life AS (
    SELECT *, lead(_version) OVER (PARTITION BY invoice_no, stock_code, invoice_date ORDER BY _version) AS until FROM hist
), daily AS (
    SELECT f.v, country, invoice_date, CAST(round(sum(quantity * CAST(unit_price AS DECIMAL(22,8))), 2) AS DOUBLE) AS total, count(*) AS n
    FROM life JOIN files f ON f.v >= _version AND (until IS NULL OR f.v < until)
    WHERE invoice_date IS NOT NULL GROUP BY ALL
)
SELECT CAST(f.v AS BIGINT) AS _version, f.arrived_at AS committed_at, old.country, old.invoice_date,
       old.total AS old_total_sales, new.total AS total_sales, old.n AS old_line_count, coalesce(new.n, 0) AS line_count
FROM daily old JOIN files f ON f.v = old.v + 1
LEFT JOIN daily new ON new.v = f.v AND new.country IS NOT DISTINCT FROM old.country AND new.invoice_date = old.invoice_date
WHERE old.total IS DISTINCT FROM new.total OR old.n IS DISTINCT FROM new.n
"""

INVOICE_VALUE_REPAIR_SQL = r"""
WITH respelt AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(UnitPrice, '[+-]?[0-9]+,[0-9]{1,2}') THEN replace(UnitPrice, ',', '.') ELSE UnitPrice END AS UnitPrice,
        CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')
             THEN coalesce(strftime(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M'), '%d-%m-%Y %H.%M'), InvoiceDate) ELSE InvoiceDate END AS InvoiceDate)
    FROM invoice_files
), old AS (""" + RETAIL_BASE_CTES + """SELECT * FROM fact
), new AS (""" + RETAIL_BASE_CTES.replace("FROM invoice_files", "FROM respelt") + f"""SELECT * FROM fact
)
SELECT CASE WHEN o.invoice_no IS NULL THEN 'insert' WHEN n.invoice_no IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       coalesce(n.invoice_no, o.invoice_no), CASE WHEN n.invoice_no IS NULL THEN o.stock_code ELSE n.stock_code END,
       CASE WHEN n.invoice_no IS NULL THEN o.invoice_date ELSE n.invoice_date END, {", ".join(f"o.{c}, n.{c}" for c in _PAYLOAD)}
FROM old o FULL JOIN new n ON o.invoice_no = n.invoice_no AND coalesce(o.stock_code, chr(1)) = coalesce(n.stock_code, chr(1))
 AND coalesce(o.invoice_date, DATE '0001-01-01') = coalesce(n.invoice_date, DATE '0001-01-01')
WHERE o.invoice_no IS NULL OR n.invoice_no IS NULL OR {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in _PAYLOAD)}
"""
