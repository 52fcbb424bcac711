"""Evaluating checks: counts, metrics, statuses and the text report."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.functions.value_class import class_count, is_fractional_text, is_integral_text
from martkit.quality.checks import (
    COMPLETENESS, CONTAINED_IN, DATA_TYPE, NON_NEGATIVE, SATISFIES, UNIQUENESS, Check, Constraint,
)

REPORT_COLUMNS = ("check", "check_level", "check_status", "constraint", "constraint_status",
                  "constraint_message")
SUCCESS = "Success"
FAILURE = "Failure"
NO_VALUES = "No values to evaluate."

def _resolve(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name``, compared case-insensitively."""
    for f in df.columns:
        if f.lower() == name.lower():
            return f
    return None


def _result(idx: int, c: Constraint, numerator: Column, denominator: Column,
            error: str | None = None) -> Column:
    return F.struct(
        F.lit(idx).alias("idx"),
        F.lit(c.column if c.column is not None else c.name).alias("target"),
        F.lit(c.text).alias("constraint"),
        F.lit(c.hint).cast("string").alias("hint"),
        numerator.cast("bigint").alias("numerator"),
        denominator.cast("bigint").alias("denominator"),
        F.lit(error).cast("string").alias("error"),
    )


def _predicate_error(df: DataFrame, predicate: str) -> str | None:
    """Why ``predicate`` cannot be evaluated on ``df``, or None when it can."""
    try:
        dtype = df.select(F.expr(predicate).alias("p")).schema[0].dataType
        df.agg(F.count_if(F.expr(predicate).cast("boolean")))  # an aggregate resolves alone but not inside the count
    except (PySparkException, ValueError) as exc:
        return f"Invalid predicate {predicate}: {str(exc).splitlines()[0]}"
    if not isinstance(dtype, (T.BooleanType, T.NullType)):
        return f"Invalid predicate {predicate}: not a boolean expression"
    return None


def _ratio_counts(df: DataFrame, c: Constraint, column: str | None):
    """Aggregate (numerator, denominator) of a ratio constraint."""
    rows = F.count(F.lit(1))
    if c.kind == COMPLETENESS:
        return F.count(F.col(column)), rows
    if c.kind == DATA_TYPE:
        col = F.col(column)
        return class_count(col, df.schema[column].dataType, c.value_class), F.count(col)
    if c.kind == NON_NEGATIVE:
        col = F.col(column)
        if isinstance(df.schema[column].dataType, T.StringType):
            number = F.when(is_integral_text(col) | is_fractional_text(col), col.cast("double"))
            ok = col.isNull() | (number >= 0)
        else:
            ok = col.isNull() | (col >= 0)
        return F.count_if(F.coalesce(ok, F.lit(False))), rows
    if c.kind == CONTAINED_IN:
        col = F.col(column).cast("string")
        return F.count_if(col.isNull() | col.isin(list(c.values))), rows
    if c.kind == SATISFIES:
        return F.count_if(F.coalesce(F.expr(c.predicate), F.lit(False))), rows
    raise ValueError(c.kind)


def _resolved_apart(df: DataFrame, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``build(df)``, with expressions that give NULL for a value they cannot handle instead of ending the job.

    How an expression treats such values is settled when it is resolved, by the session's settings. So the
    rules are resolved in a session of their own, and the caller's settings stay as they are, however many checks
    run side by side. Frames pass between the sessions as global temporary views, gone again on return.
    """
    spark = df.sparkSession
    apart = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if apart.conf.isModifiable(key):
            apart.conf.set(key, value)
    apart.conf.set("spark.sql.ansi.enabled", "false")
    views = [f"check_{uuid.uuid4().hex}" for _ in range(2)]
    try:
        df.createGlobalTempView(views[0])
        build(apart.table(f"global_temp.{views[0]}")).createGlobalTempView(views[1])
        return spark.table(f"global_temp.{views[1]}")
    finally:
        for view in views:
            spark.catalog.dropGlobalTempView(view)


def constraint_counts(df: DataFrame, check: Check, by: Sequence[str] = (),
                      expected: DataFrame | None = None) -> DataFrame:
    """Numerator and denominator of every constraint; see ``_constraint_counts``.

    A row on which a predicate fails to evaluate (text compared with a number, a division by zero)
    counts as not meeting that rule, and the other rules keep their results.
    """
    return _resolved_apart(df, lambda rows: _constraint_counts(rows, check, by, expected))


def _constraint_counts(df: DataFrame, check: Check, by: Sequence[str] = (),
                      expected: DataFrame | None = None) -> DataFrame:
    """Numerator and denominator of every constraint, per group of ``by``.

    Columns: ``by...``, idx, target (column or rule name), constraint, hint,
    numerator, denominator, error.
    A constraint on a missing column, or with a predicate that does not
    resolve, yields an error row; the others are evaluated normally.
    ``expected`` (a frame of ``by`` keys) names groups that must be reported
    even when they have no rows: they get zero counts, so every rule fails.
    """
    by = list(by)
    if not check.constraints:
        raise ValueError(f"check {check.name!r} declares no constraints")
    ratio_structs: list[Column] = []
    unique_specs: list[tuple[int, Constraint, str]] = []
    for idx, c in enumerate(check.constraints):
        column = None
        if c.column is not None:
            column = _resolve(df, c.column)
            if column is None:
                ratio_structs.append(_result(idx, c, F.lit(None), F.lit(None),
                                             f"Input data does not include column {c.column}!"))
                continue
        if c.kind == SATISFIES:
            error = _predicate_error(df, c.predicate)
            if error is not None:
                ratio_structs.append(_result(idx, c, F.lit(None), F.lit(None), error))
                continue
        if c.kind == NON_NEGATIVE and not isinstance(df.schema[column].dataType, (T.NumericType, T.StringType)):
            ratio_structs.append(_result(idx, c, F.lit(None), F.lit(None),
                                         f"Column {c.column} is not numeric"))
            continue
        if c.kind == UNIQUENESS:
            unique_specs.append((idx, c, column))
            continue
        numerator, denominator = _ratio_counts(df, c, column)
        ratio_structs.append(_result(idx, c, numerator, denominator))

    if by:
        main = df.groupBy(*by).agg(F.array(*ratio_structs).alias("r")) if ratio_structs else \
            df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    else:
        main = df.agg(F.array(*ratio_structs).alias("r")) if ratio_structs else \
            df.agg(F.count(F.lit(1)).alias("rows"))
    parts = []
    if ratio_structs:
        parts.append(main.select(*by, F.inline("r")))
    if len(unique_specs) == 1:
        parts.append(_single_uniqueness_counts(df, unique_specs[0], by, main))
    elif unique_specs:
        parts.append(_uniqueness_counts(df, unique_specs, by, main))
    if by and expected is not None:
        present = main.select(*by)
        missing = expected.select(*by).distinct().join(present, by, "left_anti")
        empty = [_result(i, c, F.lit(0), F.lit(0)) for i, c in enumerate(check.constraints)]
        parts.append(missing.select(*by, F.inline(F.array(*empty))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _single_uniqueness_counts(df: DataFrame, spec, by: list[str], main: DataFrame) -> DataFrame:
    """Counts of a check's only uniqueness rule: one grouped count of its column."""
    idx, c, column = spec
    value_counts = (df.where(F.col(column).isNotNull())
                    .groupBy(*by, column).agg(F.count(F.lit(1)).alias("n")))
    per_group = value_counts.groupBy(*by).agg(
        F.count_if(F.col("n") == 1).alias("num"), F.sum("n").alias("den"))
    if by:
        keys = main.select(*by)
        per_group = keys.join(per_group, [keys[k].eqNullSafe(per_group[k]) for k in by], "left").select(
            *[keys[k] for k in by], "num", "den")
    return per_group.select(*by, F.inline(F.array(_result(
        idx, c, F.coalesce(F.col("num"), F.lit(0)), F.coalesce(F.col("den"), F.lit(0))))))


def _uniqueness_counts(df: DataFrame, specs, by: list[str], main: DataFrame) -> DataFrame:
    """Counts of every uniqueness rule of a check from one scan and one shuffle.

    Each row is unfolded into one row per rule, holding only that rule's
    column (the others NULL, types kept), and the value counts of all rules
    are taken in a single grouped aggregate, combined on the map side.
    """
    columns = [column for _, _, column in specs]
    fields = [f"v{k}" for k in range(len(columns))]
    unfolded = [
        F.struct(F.lit(j).alias("rule"),
                 *[(F.col(c) if k == j else F.lit(None).cast(df.schema[c].dataType)).alias(fields[k])
                   for k, c in enumerate(columns)])
        for j in range(len(columns))
    ]
    rows = df.select(*by, F.inline(F.array(*unfolded)))
    present = None
    for j, name in enumerate(fields):
        cond = (F.col("rule") == j) & F.col(name).isNotNull()
        present = cond if present is None else present | cond
    value_counts = rows.where(present).groupBy(*by, "rule", *fields).agg(F.count(F.lit(1)).alias("n"))
    per_rule = value_counts.groupBy(*by, "rule").agg(
        F.count_if(F.col("n") == 1).alias("num"), F.sum("n").alias("den"))
    # Every group of the check gets a row per rule, with zero counts when the rule saw no value.
    rules = F.explode(F.array(*[F.lit(j) for j in range(len(columns))])).alias("rule")
    spine = main.select(*by, rules) if by else df.sparkSession.range(1).select(rules)
    keys = by + ["rule"]
    joined = spine.join(per_rule, [spine[k].eqNullSafe(per_rule[k]) for k in keys], "left").select(
        *[spine[k] for k in keys], "num", "den")
    results = F.array(*[_result(idx, c, F.coalesce(F.col("num"), F.lit(0)), F.coalesce(F.col("den"), F.lit(0)))
                        for idx, c, _ in specs])
    return joined.select(*by, F.element_at(results, F.col("rule") + 1).alias("r")).select(*by, "r.*")


def _metric(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _passed() -> Column:
    return (F.col("error").isNull() & (F.col("denominator") > 0)
            & (F.col("numerator") == F.col("denominator")))


def constraint_metrics(df: DataFrame, check: Check, by: Sequence[str] = (),
                       expected: DataFrame | None = None) -> DataFrame:
    """Per constraint: metric (double) and constraint_status, with the counts."""
    counts = constraint_counts(df, check, by, expected)
    return counts.select(
        *by, "idx", "target", "constraint", "hint", "numerator", "denominator", "error",
        _metric(F.col("numerator"), F.col("denominator")).alias("metric"),
        F.when(_passed(), SUCCESS).otherwise(FAILURE).alias("constraint_status"))


def _message() -> Column:
    hint = F.when(F.col("hint").isNotNull(), F.concat(F.lit(" "), F.col("hint"))).otherwise("")
    return (F.when(_passed(), F.lit(""))
            .when(F.col("error").isNotNull(), F.col("error"))
            .when(F.coalesce(F.col("denominator"), F.lit(0)) == 0, F.lit(NO_VALUES))
            .otherwise(F.concat(F.lit("Value: "), F.col("metric").cast("string"),
                                F.lit(" does not meet the constraint requirement!"), hint)))


def verify(df: DataFrame, check: Check, by: Sequence[str] = (),
           expected: DataFrame | None = None) -> DataFrame:
    """The six-column report of ``check`` on ``df`` (per group of ``by``, if given).

    ``check_status`` is Success when every constraint of the check (in the
    group) passes, otherwise the check's level, on every row. A failure
    stops nothing. Row order carries no meaning. With ``by``, ``expected``
    lists groups to report even without rows (all their rules fail).
    """
    by = list(by)
    metrics = constraint_metrics(df, check, by, expected)
    group = Window.partitionBy(*[F.col(b) for b in by]) if by else Window.partitionBy(F.lit(check.name))
    any_failed = F.max((F.col("constraint_status") == FAILURE).cast("int")).over(group)
    return metrics.select(
        *by,
        F.lit(check.name).alias("check"),
        F.lit(check.level).alias("check_level"),
        F.when(any_failed == 1, F.lit(check.level)).otherwise(SUCCESS).alias("check_status"),
        F.col("constraint"),
        F.col("constraint_status"),
        _message().alias("constraint_message"),
    )


def check_status_summary(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group of a report: check, level, status, constraint count and failures."""
    by = list(by)
    counts = report.groupBy(*by, "check", "check_level").agg(
        F.count(F.lit(1)).alias("constraints"),
        F.count_if(F.col("constraint_status") == FAILURE).alias("failed"))
    status = F.when(F.col("failed") > 0, F.col("check_level")).otherwise(SUCCESS)
    return counts.select(*by, "check", "check_level", status.alias("check_status"),
                         "constraints", "failed")
