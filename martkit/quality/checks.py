"""Checks and constraints, with the constraint texts the reports print."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

COMPLETENESS = "completeness"
UNIQUENESS = "uniqueness"
DATA_TYPE = "data_type"
NON_NEGATIVE = "non_negative"
CONTAINED_IN = "contained_in"
SATISFIES = "satisfies"


@dataclass(frozen=True)
class Constraint:
    """One rule: a metric (a ratio of two counts) that must equal 1."""

    kind: str
    column: str | None = None
    hint: str | None = None
    value_class: str | None = None
    values: tuple[str, ...] = ()
    predicate: str | None = None
    name: str | None = None

    @property
    def text(self) -> str:
        """The constraint as the stored reports describe it."""
        c = self.column
        hint = f"Some({self.hint})" if self.hint is not None else "None"
        # Report texts of the six constraint kinds; column names keep the
        # spelling used in the check.
        if self.kind == COMPLETENESS:
            return f"CompletenessConstraint(Completeness({c},None,None))"
        if self.kind == UNIQUENESS:
            return f"UniquenessConstraint(Uniqueness(List({c}),None,None))"
        if self.kind == DATA_TYPE:
            return f"AnalysisBasedConstraint(DataType({c},None),<function1>,Some(<function1>),{hint})"
        if self.kind == NON_NEGATIVE:
            return (f"ComplianceConstraint(Compliance({c} is non-negative,"
                    f"COALESCE(CAST({c} AS DECIMAL(20,10)), 0.0) >= 0,None,List({c}),None))")
        if self.kind == CONTAINED_IN:
            listed = ",".join(self.values)
            quoted = ",".join(f"'{v}'" for v in self.values)
            return (f"ComplianceConstraint(Compliance({c} contained in {listed},"
                    f"`{c}` IS NULL OR `{c}` IN ({quoted}),None,List({c}),None))")
        if self.kind == SATISFIES:
            return f"ComplianceConstraint(Compliance({self.name},{self.predicate},None,List(),None))"
        raise ValueError(f"unknown constraint kind {self.kind!r}")


@dataclass(frozen=True)
class Check:
    """A named group of constraints with a level; builder methods return new checks."""

    name: str
    level: str = "Warning"
    constraints: tuple[Constraint, ...] = field(default_factory=tuple)

    def _add(self, constraint: Constraint) -> Check:
        return replace(self, constraints=self.constraints + (constraint,))

    def is_complete(self, column: str, *, hint: str | None = None) -> Check:
        """No NULL in ``column``: non-NULL values over all rows."""
        return self._add(Constraint(COMPLETENESS, column, hint))

    def is_unique(self, column: str, *, hint: str | None = None) -> Check:
        """No value twice: non-NULL rows whose value occurs once, over non-NULL rows."""
        return self._add(Constraint(UNIQUENESS, column, hint))

    def has_data_type(self, column: str, value_class: str, *, hint: str | None = None) -> Check:
        """Every non-NULL value is of ``value_class`` (Integral, Fractional, Boolean or String)."""
        return self._add(Constraint(DATA_TYPE, column, hint, value_class=value_class))

    def is_non_negative(self, column: str, *, hint: str | None = None) -> Check:
        """No value below zero; NULL passes."""
        return self._add(Constraint(NON_NEGATIVE, column, hint))

    def is_contained_in(self, column: str, values, *, hint: str | None = None) -> Check:
        """Every value is one of ``values``, compared exactly; NULL passes."""
        return self._add(Constraint(CONTAINED_IN, column, hint, values=tuple(values)))

    def satisfies(self, predicate: str, name: str, *, hint: str | None = None) -> Check:
        """The SQL ``predicate`` is true on every row; a NULL result fails."""
        return self._add(Constraint(SATISFIES, None, hint, predicate=predicate, name=name))
