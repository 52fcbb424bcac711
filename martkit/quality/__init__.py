"""Declarative data-quality checks evaluated as Spark aggregates.

A :class:`Check` is an immutable list of constraints. :func:`verify` turns a
check and a table into the six-column text report the mart stores. Each
constraint is a ratio of two counts and passes when they are equal and not
zero. All ratio metrics of a check share one aggregate pass over the table;
all its uniqueness constraints share one grouped count (map-side combined, so
hot values collapse before the shuffle).
"""

from martkit.quality.checks import Check, Constraint
from martkit.quality.verify import check_status_summary, constraint_metrics, verify

__all__ = ["Check", "Constraint", "verify", "constraint_metrics", "check_status_summary"]
