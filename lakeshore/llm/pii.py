"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust the score.

All of it runs as Spark column expressions. E-mail addresses, IP addresses,
payment cards and international phone numbers count wherever they are well
formed; bank accounts need a valid check number, and national phone and
identity numbers, whose shape proves little, need a fitting word nearby or a
shape that nothing else has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.spans import find_spans, let, replace_spans, spans_text, unmarked

ACCEPT_SCORE = 0.5
NEARBY_BONUS = 0.3

#: Length of bank account numbers (IBAN): country codes.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}

_BYTE_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _iban_pattern() -> str:
    """Numbers as long as their country's are, so that a word behind one is never taken for its end."""
    shapes = []
    for length, codes in IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        shapes.append(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(shapes)})(?![A-Za-z0-9])"


def _iban(match: Column) -> Column:
    """Mod-97 check: the first four characters go last, letters count from 10."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    value = lambda c: F.ascii(c) - F.when(F.ascii(c) >= 65, 55).otherwise(48)
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(c == "", a).otherwise(
        (a * F.when(F.ascii(c) >= 65, 100).otherwise(10) + value(c)) % 97))
    return rest == 1


#: kind: pattern, test of a match, score of a match that passes, words nearby that raise it.
#: The look-behinds and possessive quantifiers only keep long runs of characters from being tried again and again.
KINDS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              lambda m: F.lit(True), 0.9, "mail|contact|write"),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
           lambda m: m.rlike(rf"^{_BYTE_PART}(?:\.{_BYTE_PART}){{3}}$"), 0.6, r"\bip\b|address|host|server"),
    "card": (r"(?<![0-9])[0-9](?:[ -]?+[0-9]){12,}+", _card, 0.7, "card|visa|credit|payment"),
    "card_group": (r"(?<![0-9])(?:[3-6][0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])",
                   _card, 0.7, "card|visa|credit|payment"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile"),
    "iban": (_iban_pattern(), _iban, 0.8, "iban|bank|account"),
    "local_phone": (r"(?<![0-9)+])(?<!\+[0-9]{1,3} ?)\([0-9]{3}\) [0-9]{3}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.5,
                    "phone|call|tel|mobile"),
    "identity": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3,
                 r"\bssn\b|social security|tax id|identity"),
}
BASE_KINDS = ("email", "ip", "card", "phone")


def _score(kind: str):
    _, test, base, words = KINDS[kind]

    def score(match: Column, near: Column) -> Column:
        value = F.lit(base) + F.when(near.rlike(words), NEARBY_BONUS).otherwise(0.0)
        return F.when(test(match) & (value >= ACCEPT_SCORE), F.least(value, F.lit(1.0)))

    return score


def personal_data(text: Column) -> Column:
    """Spans of personal data (kind, start, end, score), by kind in the order of KINDS, then by start.

    Positions are in code points, the end exclusive. A null text has none. A
    card number written in groups is found inside a longer run of digits too, as card_group.
    """
    overlap = lambda x, y: (y["kind"] == "card") & (y["start"] < x["end"]) & (x["start"] < y["end"])
    return let(let(unmarked(text), lambda t: F.concat(*(find_spans(t, kind, KINDS[kind][0], _score(kind)) for kind in KINDS))),
               lambda found: F.filter(found, lambda x: (x["kind"] != "card_group") | ~F.exists(found, lambda y: overlap(x, y))))


def redacted(text: Column) -> Column:
    """The text with all personal data replaced by its kind in brackets; null stays null."""
    out = unmarked(text)
    for kind in ("iban", "card", "card_group", "phone", "local_phone", "identity", "email", "ip"):
        out = replace_spans(out, kind.removesuffix("_group"), KINDS[kind][0], _score(kind))
    return out


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the plain kinds, and all spans."""
    found = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))
