"""Typing of text fields landed from files, with the rules for what fits.

A landed field is text. It fits INT when it is optionally signed digits in INT
range, BIGINT likewise in BIGINT range, DOUBLE when it is a plain decimal
number written with a dot (a comma fails), and STRING always. An empty field
is null and fits every type. Everything is a native Spark expression, so the
typing runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of text that may be typed as a whole number or a decimal number.
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

TYPE_ORDER = ("INT", "BIGINT", "DOUBLE", "STRING")


def blank_to_null(c: Column) -> Column:
    """An empty field reads as null, as a CSV reader does."""
    return F.when(c != F.lit(""), c)


def fits(c: Column, type_name: str) -> Column:
    """True when the (non-empty) text fits the type; null text fits anything."""
    t = type_name.upper()
    if t == "STRING":
        return F.lit(True)
    if t in ("INT", "INTEGER"):
        ok = c.rlike(WHOLE_NUMBER_TEXT) & c.try_cast("int").isNotNull()
    elif t in ("BIGINT", "LONG"):
        ok = c.rlike(WHOLE_NUMBER_TEXT) & c.try_cast("bigint").isNotNull()
    elif t == "DOUBLE":
        ok = c.rlike(DECIMAL_NUMBER_TEXT)
    else:
        raise ValueError(f"unsupported landed type {type_name}")
    return c.isNull() | ok


def typed(c: Column, type_name: str) -> Column:
    """The value of the text in the type, null when it does not fit."""
    t = type_name.upper()
    if t == "STRING":
        return c
    target = {"INTEGER": "int", "LONG": "bigint"}.get(t, t.lower())
    return F.when(fits(c, t), c.try_cast(target))



def type_from_flags(all_int: Column, all_bigint: Column, all_double: Column, non_null: Column) -> Column:
    """INT, BIGINT, DOUBLE or STRING from the fit flags; all-null is STRING."""
    return (F.when(non_null == 0, F.lit("STRING"))
            .when(all_int, F.lit("INT"))
            .when(all_bigint, F.lit("BIGINT"))
            .when(all_double, F.lit("DOUBLE"))
            .otherwise(F.lit("STRING")))


def rescued_json(fields: dict[str, tuple[Column, Column]], file_path: Column) -> Column:
    """JSON object of the fields that did not fit, with the file they came from.

    `fields` maps a column name to (raw text, fits flag). The result is null
    when every field fits; otherwise it holds the original text of each
    misfit under its column name plus `_file_path`.
    """
    misfits = [(~ok) for _, ok in fields.values()]
    any_bad = F.lit(False)
    for m in misfits:
        any_bad = any_bad | m
    body = F.struct(*[F.when(~ok, raw).alias(name) for name, (raw, ok) in fields.items()],
                    file_path.alias("_file_path"))
    return F.when(any_bad, F.to_json(body))


def landed_columns(present: Collection[str], schema: dict[str, str], file_path: Column,
                   rescue_col: str = "_rescued_data") -> list[Column]:
    """The typed columns of `schema` (name -> type), then the rescued misfits, for a table with the `present` text columns."""
    raw = {name: (blank_to_null(F.col(name)) if name in present else F.lit(None).cast("string"))
           for name in schema}
    checks = {name: (raw[name], fits(raw[name], t)) for name, t in schema.items() if t.upper() != "STRING"}
    cols = [typed(raw[name], t).alias(name) for name, t in schema.items()]
    return cols + [rescued_json(checks, file_path).alias(rescue_col)]


def type_landed(df, schema: dict[str, str], file_path: Column, rescue_col: str = "_rescued_data"):
    """Type landed text columns by `schema` (name -> type) and rescue misfits.

    Columns missing from `df` come out null. Other columns of `df` are kept
    after the typed ones.
    """
    rest = [c for c in df.columns if c not in schema]
    return df.select(*landed_columns(df.columns, schema, file_path, rescue_col), *rest)


# Day-first invoice timestamps: 1-2 digit day, month and hour, 4-digit year,
# 2-digit minute, as in 06-01-2021 13.54.
DAY_FIRST_TEXT = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2})\.([0-9]{2})$"


def day_first_timestamp(c: Column) -> Column:
    """Parse `d-M-yyyy H.mm` text; any other shape or an impossible value is null."""
    def part(i: int, width: int) -> Column:
        return F.lpad(F.regexp_extract(c, DAY_FIRST_TEXT, i), width, "0")
    iso = F.concat(part(3, 4), F.lit("-"), part(2, 2), F.lit("-"), part(1, 2), F.lit(" "),
                   part(4, 2), F.lit(":"), part(5, 2))
    return F.when(c.rlike(DAY_FIRST_TEXT), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm")))


def day_first_date(c: Column) -> Column:
    """Calendar date of day-first invoice text (the time is dropped)."""
    return F.to_date(day_first_timestamp(c))


# Money is summed exactly: a price written as decimal text is held as a
# decimal with room for 8 fractional digits, multiplied by the whole
# quantity, summed, then rounded half-up to cents.
PRICE_DECIMAL = "decimal(22,8)"


def line_amount_exact(quantity: Column, unit_price: Column) -> Column:
    """quantity * unit_price as an exact decimal (unrounded)."""
    return quantity.cast("decimal(12,0)") * unit_price.cast(PRICE_DECIMAL)


def cents(amount: Column) -> Column:
    """Round an exact decimal amount half-up to 2 places."""
    return F.round(amount, 2).cast("decimal(18,2)")
