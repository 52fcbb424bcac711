"""Column profiles that can be added up.

A state holds what the profile of a column needs to know about some of a table's rows: counts, mean and squared
deviations, extremes and a distinct-count sketch. States of any parts merge into the profile of all their rows, so
rows that were profiled once need not be read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.value_class import (
    BOOLEAN, FRACTIONAL, INTEGRAL, STRING, UNKNOWN, dtype_class, is_boolean_text, is_fractional_text, is_integral_text,
)
from martkit.operators.profile import DEFAULT_LG_K

STATE_FIELDS = ("column", "position", "kind", "rows", "n", "integral", "fractional", "boolean", "numbers", "mean",
                "deviation", "min", "max", "sketch")


def _state(name: str, position: int, dtype: T.DataType, lg_k: int) -> Column:
    c = F.col("`" + name.replace("`", "``") + "`")
    kind = dtype_class(dtype)
    if kind is None:
        number = F.when(is_integral_text(c) | is_fractional_text(c), c.cast("double"))
        classes = [F.count_if(test(c)) for test in (is_integral_text, is_fractional_text, is_boolean_text)]
    else:
        number = c.cast("double") if kind in (INTEGRAL, FRACTIONAL) else F.lit(None).cast("double")
        classes = [F.lit(0).cast("bigint")] * 3
    key = c if isinstance(dtype, (T.IntegerType, T.LongType)) else F.when(c.isNotNull(), F.xxhash64(c))
    values = (F.lit(name), F.lit(position), F.lit(kind).cast("string"), F.count(F.lit(1)), F.count(c), *classes,
              F.count(number), F.avg(number), F.var_pop(number) * F.count(number), F.min(number), F.max(number),
              F.hll_sketch_agg(key, lg_k))
    return F.struct(*[v.alias(f) for v, f in zip(values, STATE_FIELDS, strict=True)])


def column_states(df: DataFrame, by: list[str], columns: list[str] | None = None, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One state per group of the ``by`` columns and column of ``df`` (default: all others), in one pass."""
    columns = [c for c in df.columns if c not in by] if columns is None else columns
    states = [_state(name, i, df.schema[name].dataType, lg_k).alias(f"_state{i}") for i, name in enumerate(columns)]
    return df.groupBy(*by).agg(*states).select(*by, F.inline(F.array(*[F.col(f"_state{i}") for i in range(len(columns))])))


def merged_profile(states: DataFrame, by: list[str]) -> DataFrame:
    """The profile of all rows that ``states`` cover, per group of the ``by`` columns.

    Columns, classes and NULLs are those of :func:`~martkit.operators.profile.profile`. Squared deviations are moved to
    the common mean before they are summed, so large values that differ little keep their deviation.
    """
    whole = Window.partitionBy(*by, "column")
    common = F.try_divide(F.sum(F.col("mean") * F.col("numbers")).over(whole), F.sum("numbers").over(whole))
    sums = states.withColumn("common", common).groupBy(*by, "column").agg(
        F.min("position").alias("position"), F.min("kind").alias("kind"),
        *[F.sum(f).alias(f) for f in ("rows", "n", "integral", "fractional", "boolean", "numbers")],
        F.min("common").alias("mean"),
        F.sum(F.col("deviation") + F.col("numbers") * (F.col("mean") - F.col("common")) ** 2).alias("deviation"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("distinct"))
    n = F.col("n")
    kind = F.coalesce("kind", F.when(n == 0, UNKNOWN).when(F.col("integral") == n, INTEGRAL)
                      .when(F.col("integral") + F.col("fractional") == n, FRACTIONAL)
                      .when(F.col("boolean") == n, BOOLEAN).otherwise(STRING))
    numeric = kind.isin(INTEGRAL, FRACTIONAL)
    return sums.select(
        *by, "position", "column", kind.alias("dataType"),
        F.try_divide(n.cast("double"), F.col("rows").cast("double")).alias("completeness"),
        F.col("distinct").alias("approxDistinctCount"),
        F.when(numeric, F.col("mean")).alias("mean"),
        F.when(numeric, F.sqrt(F.try_divide("deviation", "numbers"))).alias("stdDev"),
        *[F.when(numeric, F.col(f)).alias(f) for f in ("min", "max")])
