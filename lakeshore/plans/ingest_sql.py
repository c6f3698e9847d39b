"""Reference SQL (DuckDB dialect) for the ingest-rule jobs, used as tests.

The statements are assembled from the landed column lists by one rule per
column, so each column gets the same type test.
"""

_INT = r"regexp_matches({c}, '^[+-]?[0-9]+$') AND try_cast({c} AS INTEGER) IS NOT NULL"
_BIGINT = r"regexp_matches({c}, '^[+-]?[0-9]+$') AND try_cast({c} AS BIGINT) IS NOT NULL"
_DOUBLE = r"regexp_matches({c}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')"

CUSTOMER_COLUMNS = ["CustomerID", "CustomerName"]
INVOICE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                   "CustomerID", "Country", "Channel"]
HINTS = {"customers": {"CustomerID": "INT"},
         "invoices": {"InvoiceNo": "INT", "Quantity": "INT", "UnitPrice": "DOUBLE", "CustomerID": "INT"}}
TABLES = {"customers": ("customer_files", CUSTOMER_COLUMNS), "invoices": ("invoice_files", INVOICE_COLUMNS)}


def _v(c: str) -> str:
    return f"nullif(\"{c}\", '')"


def _inferred(c: str) -> str:
    v = _v(c)
    return (f"CASE WHEN count({v}) = 0 THEN 'STRING' "
            f"WHEN bool_and(({_INT.format(c=v)}) OR {v} IS NULL) THEN 'INT' "
            f"WHEN bool_and(({_BIGINT.format(c=v)}) OR {v} IS NULL) THEN 'BIGINT' "
            f"WHEN bool_and(({_DOUBLE.format(c=v)}) OR {v} IS NULL) THEN 'DOUBLE' ELSE 'STRING' END")


def _schema_select(dataset: str, hinted: bool) -> str:
    table, cols = TABLES[dataset]
    parts = []
    for i, c in enumerate(cols):
        hint = HINTS[dataset].get(c) if hinted else None
        t = f"'{hint}'" if hint else _inferred(c)
        source = "" if hint else f" FROM {table}"
        parts.append(f"SELECT '{dataset}' AS dataset, {i + 1} AS ordinal, '{c}' AS column_name, "
                     f"{t} AS data_type{source}")
    return "\nUNION ALL\n".join(parts)


SCHEMA_INFERENCE_SQL = _schema_select("customers", False) + "\nUNION ALL\n" + _schema_select("invoices", False)
SCHEMA_HINTS_OVERRIDE_SQL = _schema_select("customers", True) + "\nUNION ALL\n" + _schema_select("invoices", True)


def _misfit_select(dataset: str) -> str:
    table, _ = TABLES[dataset]
    parts = []
    for c, t in HINTS[dataset].items():
        v = _v(c)
        test = {"INT": _INT, "DOUBLE": _DOUBLE}[t].format(c=v)
        parts.append(f"SELECT '{dataset}' AS dataset, source_file, line_no, '{c}' AS column_name, "
                     f"\"{c}\" AS raw_value FROM {table} WHERE {v} IS NOT NULL AND NOT ({test})")
    return "\nUNION ALL\n".join(parts)


RESCUE_REPORT_SQL = _misfit_select("customers") + "\nUNION ALL\n" + _misfit_select("invoices")

INVOICE_TARGET = {"InvoiceNo": "INT", "StockCode": "STRING", "Description": "STRING", "Quantity": "INT",
                  "InvoiceDate": "STRING", "UnitPrice": "DOUBLE", "CustomerID": "INT", "Country": "STRING"}


def _conformance() -> str:
    per_col = []
    for c in INVOICE_COLUMNS:
        present = f"count({_v(c)}) > 0" if c == "Channel" else "true"
        per_col.append(f"SELECT source_file, '{c}' AS column_name, {present} AS present, "
                       f"CASE WHEN count({_v(c)}) > 0 THEN {_inferred(c)} END AS ftype, "
                       f"{_inferred(c)} AS shown FROM invoice_files GROUP BY source_file")
    targets = " UNION ALL ".join(f"SELECT '{c}' AS column_name, '{t}' AS target_type"
                                 for c, t in INVOICE_TARGET.items())
    return f"""
WITH f AS ({' UNION ALL '.join(per_col)}),
t AS ({targets}),
j AS (
    SELECT f.source_file, f.column_name, f.present, f.ftype, f.shown, t.target_type
    FROM f LEFT JOIN t ON f.column_name = t.column_name
)
SELECT source_file, column_name,
       CASE WHEN present AND target_type IS NULL THEN 'extra'
            WHEN NOT present AND target_type IS NOT NULL THEN 'missing'
            ELSE 'type' END AS issue,
       CASE WHEN present THEN shown END AS file_type, target_type
FROM j
WHERE (present AND target_type IS NULL)
   OR (NOT present AND target_type IS NOT NULL)
   OR (present AND ftype IS NOT NULL AND ftype <> target_type
       AND NOT (ftype = 'INT' AND target_type IN ('BIGINT', 'DOUBLE')))
"""


SCHEMA_CONFORMANCE_CHECK_SQL = _conformance()
