"""Word normalisation and splitting as column expressions.

A line's words: delete every character that is not an ASCII letter, digit or
space (so ``don't`` becomes ``dont`` and a tab joins its neighbours), lower-case
what is left, split at each single space and drop the empty pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive normalisation: ASCII letters, digits and the space.
UNWANTED_CHARACTERS = "[^a-zA-Z0-9 ]"


def normalize_text(col: Column) -> Column:
    """Delete unwanted characters, then lower-case. Null stays null."""
    return F.lower(F.regexp_replace(col, UNWANTED_CHARACTERS, ""))


def split_words(col: Column) -> Column:
    """The non-empty words of a line as an array (empty for a null line)."""
    pieces = F.split(normalize_text(col), " ")
    return F.coalesce(F.filter(pieces, lambda w: w != ""), F.array().cast("array<string>"))
