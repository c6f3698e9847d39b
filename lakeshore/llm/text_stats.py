"""Per-text statistics that quality rules and classifiers read.

`text_statistics` is one Arrow UDF: a text goes to Python once and a row of
numbers comes back, so every later rule is a plain Spark column expression.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.llm.words import SPACES, hashed_words, repeated_word_mask

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))

#: Byte classes of the character histogram; a character of several bytes counts once, by its first.
CHAR_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": SPACES,
    "stop": b".,;:!?'\"()-",
    "symbol": b"#*$%&|<>@+=/\\^~_`[]{}",
    "wide": bytes(range(0xC0, 0x100)),
}
_MEMBERS = np.array([[b in members for b in range(256)] for members in CHAR_CLASSES.values()], np.int64)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_top_word", "n_stops", *(f"n_{name}" for name in CHAR_CLASSES))
SCHEMA = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"


def char_histogram(text: bytes) -> np.ndarray:
    """Number of characters of each class of CHAR_CLASSES."""
    return _MEMBERS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def measure(text: bytes) -> tuple[int, ...]:
    """The counts of one text, in the order of COUNTS."""
    words = hashed_words(text)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    ordered = np.sort(words)
    times = np.diff(np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)), prepend=-1) if len(words) else words
    return (len(words),
            len(text.translate(None, SPACES + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines),
            len(lines) - len(set(lines)),
            int(repeated_word_mask(words, WINDOW_WORDS).sum()),
            len(times),
            int(times.max(initial=0)),
            text.count(b". ") + text.count(b".\n") + text.endswith(b"."),
            *char_histogram(text).tolist())


def _statistics(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(text.as_py()) for text in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], names=list(COUNTS))


def text_statistics(text: Column) -> Column:
    """A struct of the counts named in COUNTS; a null text counts as an empty one.

    n_repeat_words counts the words in five-word windows that occur twice or
    more in the text; n_dup_lines the lines with a word that equal an earlier
    line; n_top_word the occurrences of the most frequent word; n_stops the
    sentence ends.
    """
    return F.arrow_udf(_statistics, SCHEMA)(F.coalesce(text, F.lit("")).cast("binary"))
