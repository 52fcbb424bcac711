"""Age bands used by the mart queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels as the mart reports them: ten-year bands from 10 to 69,
# one band for 70 and over, and one for unknown (NULL or under 10).
AGE_BANDS = (
    (10, 19, "10대"),
    (20, 29, "20대"),
    (30, 39, "30대"),
    (40, 49, "40대"),
    (50, 59, "50대"),
    (60, 69, "60대"),
)
SEVENTY_AND_OVER = "70대 이상"
UNKNOWN_BAND = "미확인"


def age_band(age: Column | str) -> Column:
    """Label an age with its band; bounds are inclusive."""
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for low, high, label in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(age >= 70, SEVENTY_AND_OVER).otherwise(UNKNOWN_BAND)
