"""Safe numeric casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(col: Column | str, type_name: str = "int") -> Column:
    """Truncate toward zero into ``type_name``; NaN, overflow and unparsable text give NULL.

    ``try_cast`` keeps the result NULL instead of failing the job under ANSI mode, so
    a single bad value never stops a load.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(type_name)
