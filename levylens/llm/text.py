"""Column helpers for words and letters, with exact ASCII rules on every platform.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import col_of

SPACES = " \t\n\x0b\f\r"


def whole(text: Column | str) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(col_of(text), F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    c = col_of(text)
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(
        F.translate(c, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column | str) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    trimmed = F.btrim(whole(text), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
