"""Column expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def pieces(text: Column, separators: str) -> Column:
    """The non-empty parts of ``text`` between runs of ``separators``, a regular expression."""
    return F.filter(F.split(text, separators), lambda w: w != "")
