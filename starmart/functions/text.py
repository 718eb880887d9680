"""Text rules of the code-list lines and of region codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_whitespace(col: Column | str) -> Column:
    """Remove surrounding whitespace, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def strip_quotes(col: Column | str) -> Column:
    """Remove surrounding single quotes, however many."""
    return F.regexp_replace(_c(col), r"^'+|'+$", "")


def normalize_label(col: Column | str) -> Column:
    """Replace a non-word character followed by commas with one space, then strip.

    ``(?U)`` makes letters of any script word characters, so accented names survive.
    """
    return strip_whitespace(F.regexp_replace(_c(col), r"(?U)\W,+", " "))


def strip_region_prefix(col: Column | str, prefix: str = "US-") -> Column:
    """Delete every occurrence of ``prefix`` anywhere in the text."""
    return F.replace(_c(col), F.lit(prefix), F.lit(""))
