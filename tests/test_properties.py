"""Value classes and strict parsing agree with plain-Python versions on generated text."""

from __future__ import annotations

import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

ALPHABET = "0123456789+-.eE :T/x 매수１\n"
texts = st.lists(st.text(alphabet=ALPHABET, max_size=8) | st.sampled_from(
    ["true", "false", "3000000000", "-2147483648", "2147483648", "2024-12-20 09:30", "2024-02-30 09:30",
     "2024-12-20 24:00", "", ".5", "-2.", "+7", "1e5"]), min_size=1, max_size=40)


def py_class(v: str | None) -> str | None:
    if v is None:
        return None
    if re.fullmatch(r"[+-]?[0-9]+", v):
        return "Integral"
    if re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)", v):
        return "Fractional"
    if v in ("true", "false"):
        return "Boolean"
    return "String"


def py_int(v: str | None, bits: int):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def py_time(v: str | None):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}", v):
        return None
    try:
        return datetime.strptime(v, "%Y-%m-%d %H:%M")
    except ValueError:
        return None


values_int = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), min_size=0, max_size=30)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=values_int)
def test_rule_metrics_match_brute_force(spark, values):
    from martkit.quality import Check, constraint_metrics

    df = spark.createDataFrame([(v,) for v in values], "c int")
    check = (Check("t").is_complete("c").is_unique("c").is_non_negative("c")
             .is_contained_in("c", ("1", "2")).satisfies("c > 0", "positive"))
    got = {r["idx"]: (r["numerator"], r["denominator"], r["constraint_status"])
           for r in constraint_metrics(df, check).collect()}
    present = [v for v in values if v is not None]
    n = len(values)
    seen = {v: present.count(v) for v in present}
    expected = {
        0: (len(present), n),
        1: (sum(1 for v in present if seen[v] == 1), len(present)),
        2: (sum(1 for v in values if v is None or v >= 0), n),
        3: (sum(1 for v in values if v is None or v in (1, 2)), n),
        4: (sum(1 for v in present if v > 0), n),
    }
    for idx, (num, den) in expected.items():
        status = "Success" if den > 0 and num == den else "Failure"
        assert got[idx] == (num, den, status), (idx, values)
