"""Words of whole texts as SQL columns, for jobs that stay inside the JVM."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_letters(text: Column) -> Column:
    """`text` with A-Z as a-z and nothing else changed.

    `lower` is much faster than `translate`, but also changes other capitals,
    so it serves only texts without them.
    """
    return F.when(text.rlike(r"[^\x00-\x7F\p{Ll}]"), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(text))


def word_array(text: Column, between: str) -> Column:
    """The words between characters of the class `between`, in order. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{between}]+"), "")
