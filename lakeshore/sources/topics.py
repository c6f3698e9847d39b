"""Decoding message-topic records (key, value, topic, partition, offset, timestamp).

Values are UTF-8 JSON payloads. A record decodes when its bytes are valid
UTF-8 and parse as a JSON object; everything else is quarantined. Payload
timestamps are ISO-8601 UTC text and become TIMESTAMP values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]

# Payload fields of each wearable topic, as JSON is decoded.
PROFILE_PAYLOAD = "user_id BIGINT, name STRING, age INT, sex STRING, city STRING, state STRING, user_type STRING"
BPM_PAYLOAD = "device_id BIGINT, timestamp STRING, heart_rate DOUBLE"
GYM_PAYLOAD = "mac_address STRING, gym STRING, login_time STRING, logout_time STRING"
WORKOUT_PAYLOAD = "user_id BIGINT, workout_id INT, timestamp STRING, action STRING, session_id BIGINT"
PAYLOADS = {"profile": PROFILE_PAYLOAD, "bpm": BPM_PAYLOAD, "gym": GYM_PAYLOAD, "workout": WORKOUT_PAYLOAD}


def value_text() -> Column:
    return F.col("value").cast("string")


STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}


def _in_braces(text: Column) -> Column:
    """Whether nothing but white space stands outside the outer braces. Most texts have none there, and need no pattern."""
    return (text.startswith("{") | text.rlike(r"^\s*\{")) & (text.endswith("}") | text.rlike(r"\}\s*$"))


def _parsed(names: Sequence[str]) -> list[Column]:
    """The `payload` text of a record, its named fields as text in `__p`, and whether its shape is that of an object.

    Each payload is parsed once: every field is read as JSON text next to a
    corrupt-record column, so malformed payloads are recognised by the same parse.
    """
    text_schema = ", ".join(f"`{n}` STRING" for n in [*names, "_corrupt_record"])
    return [value_text().alias("payload"), F.from_json(value_text(), text_schema, STRICT_JSON).alias("__p"),
            (F.is_valid_utf8("value") & _in_braces(value_text())).alias("__braced")]


def _is_object() -> Column:
    """Whether a parsed record's payload is valid UTF-8 text of a JSON object."""
    return F.coalesce(F.col("__braced") & F.col("__p").isNotNull() & F.col("__p._corrupt_record").isNull(), F.lit(False))


def as_text(records: DataFrame, payload: str | None = None) -> DataFrame:
    """Records with key and value as text, plus the JSON-object flag.

    With the fields of the topic's `payload`, these are kept as text in `fields`.
    `decode_all` takes them from there, so later steps don't parse the value again.
    """
    names = [n for n, _ in _fields(payload)] if payload else []
    rows = records.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"), "timestamp", *_parsed(names))
    fields = [F.when(_is_object(), F.struct(*[F.col(f"__p.`{n}`").alias(n) for n in names])).alias("fields")] if names else []
    return rows.select("topic", "partition", "offset", "key", F.col("payload").alias("value"), "timestamp",
                       _is_object().alias("is_json"), *fields)


def fields_schema(payload: str) -> str:
    """Type of the `fields` column that `as_text` adds."""
    return "struct<" + ", ".join(f"`{n}`: string" for n, _ in _fields(payload)) + ">"


def iso_utc(c: Column) -> Column:
    """ISO-8601 text with date and time to TIMESTAMP; text of another shape is null."""
    return F.when(c.rlike(r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d"), c.try_cast("timestamp"))


def _fields(payload: str) -> list[tuple[str, str]]:
    out = []
    for part in payload.split(","):
        name, typ = part.strip().split(None, 1)
        out.append((name, typ.strip()))
    return out


def decode_all(records: DataFrame, payload: str) -> DataFrame:
    """Every record with `json_ok` and, where it decodes, the payload fields.

    Records are raw, or landed by `as_text` with their fields. Raw payloads
    are parsed inside a generator, which keeps the optimizer from copying the
    parse into each filter on a field. The fields are read as text, then cast
    to their type. Keeps `partition`, `offset`, the record `timestamp` (as
    `record_time`), the key and the payload text.
    """
    fields = _fields(payload)
    if "fields" in records.columns:
        rows = records.withColumnsRenamed({"value": "payload", "timestamp": "record_time", "fields": "__p"})
        ok = F.col("is_json")
    else:
        rows = records.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                              F.col("timestamp").alias("record_time"), F.inline(F.array(F.struct(*_parsed([n for n, _ in fields])))))
        ok = _is_object()
    typed = [F.when(ok, F.col(f"__p.`{n}`") if t.upper() == "STRING" else F.col(f"__p.`{n}`").try_cast(t))
             .alias(n) for n, t in fields]
    return rows.select("topic", "partition", "offset", "key", "record_time", "payload",
                       ok.alias("json_ok"), *typed)


def decode(records: DataFrame, payload: str) -> DataFrame:
    """Decodable records with the payload fields as columns (see `decode_all`)."""
    return (decode_all(records, payload).where("json_ok")
            .drop("json_ok", "topic", "key"))
