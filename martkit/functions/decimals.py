"""The decimal cast the non-negative rule prints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE_DECIMAL = "decimal(20,10)"


def coalesce_cast_decimal(c: Column | str) -> Column:
    """``COALESCE(CAST(c AS DECIMAL(20,10)), 0)``, with zero where the value does not fit."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.try_cast(RULE_DECIMAL), F.lit(0).cast(RULE_DECIMAL))
