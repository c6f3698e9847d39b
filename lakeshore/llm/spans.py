"""Spans of pattern matches in texts, with Spark's own functions only.

Spark's regular expression functions return matched text but no positions. Here
every match is set between marker characters, the text is split at them, and
the lengths of the pieces give each match's place in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A private-use character that no pattern matches; in texts that hold it, it counts as its neighbour.
MARK, STAND_IN = "\ue000", "\ue001"
NO_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
NEAR_CHARS = 40
BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value worked out once."""
    return F.transform(F.array(value), body)[0]


def unmarked(text: Column) -> Column:
    """The text without marker characters; as long as before."""
    return F.when(F.contains(text, F.lit(MARK)), F.translate(text, MARK, STAND_IN)).otherwise(text)


def split_at_matches(text: Column, pattern: str) -> Column:
    """Pieces of the text: at odd places the matches, at even places what lies between them."""
    return F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK, -1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _starts(pieces: Column, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """Calls use with a function that gives the start of piece i.

    Lengths are summed in blocks first, so a text with many matches costs far
    less than one sum over all earlier pieces for each.
    """
    def with_blocks(sizes: Column, totals: Column) -> Column:
        offsets = F.transform(F.sequence(F.lit(0), F.size(totals) - 1), lambda b: _sum(F.slice(totals, 1, b)))
        return let(offsets, lambda before: use(lambda i: before[F.floor(i / BLOCK).cast("int")] + _sum(
            F.slice(sizes, (F.floor(i / BLOCK) * BLOCK).cast("int") + 1, i % BLOCK))))

    return let(F.transform(pieces, F.length), lambda sizes: let(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")),
                    lambda b: _sum(F.slice(sizes, b * BLOCK + 1, BLOCK))),
        lambda totals: with_blocks(sizes, totals)))


def find_spans(text: Column, kind: str, pattern: str, score: Callable[[Column, Column], Column]) -> Column:
    """Spans (kind, start, end, score) of the leftmost, non-overlapping matches, in text order.

    score gets the match and the text around it, NEAR_CHARS on either side, in
    lower case; matches with a null score are dropped. text must be `unmarked`; a null
    text has no spans.
    """
    def spans(pieces: Column) -> Column:
        def near(i: Column) -> Column:
            return F.lower(F.concat(F.right(pieces[i - 1], F.lit(NEAR_CHARS)), F.lit(" "),
                                    F.left(pieces[i + 1], F.lit(NEAR_CHARS))))

        kept = F.filter(F.transform(F.sequence(F.lit(1), F.size(pieces) - 1, F.lit(2)), lambda i: F.struct(
            i.alias("i"), score(pieces[i], near(i)).cast("double").alias("score"))), lambda x: x["score"].isNotNull())
        return let(kept, lambda found: F.when(F.size(found) > 0, _starts(pieces, lambda start: F.transform(
            found, lambda x: let(start(x["i"]), lambda at: F.struct(
                F.lit(kind).alias("kind"), at.alias("start"), (at + F.length(pieces[x["i"]])).alias("end"),
                x["score"].alias("score")))))))

    return F.coalesce(F.when(text.rlike(pattern), let(split_at_matches(text, pattern), spans)),
                      F.array().cast(NO_SPANS))


def replace_spans(text: Column, kind: str, pattern: str, accept: Callable[[Column, Column], Column]) -> Column:
    """The text with each match that `accept` scores replaced by the kind in brackets."""
    def joined(pieces: Column) -> Column:
        def near(i: Column) -> Column:
            return F.lower(F.concat(F.right(pieces[i - 1], F.lit(NEAR_CHARS)), F.lit(" "),
                                    F.left(pieces[i + 1], F.lit(NEAR_CHARS))))

        return F.array_join(F.transform(pieces, lambda x, i: F.when(
            (i % 2 == 1) & F.when(i % 2 == 1, accept(x, near(i))).isNotNull(), F.lit(f"[{kind.upper()}]")).otherwise(x)), "")

    return let(text, lambda t: F.when(t.rlike(pattern), let(split_at_matches(t, pattern), joined)).otherwise(t))


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
