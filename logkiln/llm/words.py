"""Words of a text as Spark expressions: ASCII letters are folded, and a word is a
run of ASCII letters, digits and non-ASCII characters."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words in order; a null has none."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, _GAP), "")
