"""Helpers for locale-independent string comparison."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. `lower` would also convert the Kelvin sign to an ASCII k."""
    return translate(text, ascii_uppercase, ascii_lowercase)
