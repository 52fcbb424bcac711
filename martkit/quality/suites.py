"""The declared checks of the operational tables.

Each suite reproduces the mart's published rules: the names, hints and
predicates below appear verbatim in the stored reports.
"""

from __future__ import annotations

from martkit.functions.value_class import FRACTIONAL, INTEGRAL, STRING
from martkit.operators.filters import TRADE_SIDES
from martkit.quality.checks import Check

CHECK_NAME = "Comprehensive Data Quality Check"
CHECK_LEVEL = "Warning"

# The sex values the customer rule declares (male, female). The data spells
# them 남 and 여, so the declared rule fails; the list is a parameter.
DECLARED_SEX_VALUES = ("남자", "여자")
OBSERVED_SEX_VALUES = ("남", "여")

BAR_PRICE_COLUMNS = ("Close", "High", "Low", "Open")
# Bar tables' columns as the bar check spells them; Ticker resolves to ticker.
BAR_CHECK_COLUMNS = ("Datetime", "Close", "High", "Low", "Open", "Volume", "Company", "Ticker")


def budget_check() -> Check:
    """Seven rules on accounts."""
    return (Check(CHECK_NAME, CHECK_LEVEL)
            .is_complete("budget_id", hint="No nulls in budget_id")
            .is_complete("budget", hint="No nulls in budget")
            .is_unique("budget_id", hint="Unique budget_id")
            .is_non_negative("budget", hint="Non-negative budget")
            .has_data_type("budget_id", INTEGRAL, hint="budget_id is an integer")
            .has_data_type("budget", INTEGRAL, hint="budget is an integer")
            .satisfies("budget < 100000000", "Valid budget range"))


def customer_check(sex_values=DECLARED_SEX_VALUES) -> Check:
    """Ten rules on customers."""
    return (Check(CHECK_NAME, CHECK_LEVEL)
            .is_complete("customer_id", hint="No nulls in id")
            .is_unique("customer_id", hint="Unique id")
            .has_data_type("customer_id", INTEGRAL, hint="id is an integer")
            .is_complete("name", hint="No nulls in name")
            .is_contained_in("sex", sex_values)
            .satisfies("age > 18 and age < 150", "age is greater than 18")
            .has_data_type("age", INTEGRAL, hint="age is an integer")
            .is_complete("budget_id", hint="No nulls in budget_id")
            .is_unique("budget_id", hint="Unique budget_id")
            .has_data_type("budget_id", INTEGRAL, hint="budget_id is an integer"))


def trade_check() -> Check:
    """Fourteen rules on orders."""
    return (Check(CHECK_NAME, CHECK_LEVEL)
            .is_complete("order_id", hint="No nulls in order_id")
            .is_unique("order_id", hint="Unique order_id")
            .has_data_type("order_id", INTEGRAL, hint="order_id is an integer")
            .is_complete("customer_id", hint="No nulls in customer_id")
            .has_data_type("customer_id", INTEGRAL, hint="customer_id is an integer")
            .is_complete("stock_id", hint="No nulls in stock_id")
            .has_data_type("stock_id", INTEGRAL, hint="stock_id is an integer")
            .is_complete("trade_type", hint="No nulls in transaction_type")
            .is_contained_in("trade_type", TRADE_SIDES)
            .is_complete("quantity", hint="No nulls in quantity")
            .is_non_negative("quantity", hint="quantity is non-negative")
            .has_data_type("quantity", INTEGRAL, hint="quantity is an integer")
            .satisfies("quantity > 0", "quantity is greater than 0")
            .has_data_type("order_datetime", STRING, hint="order_datetime is a string"))


def stock_check() -> Check:
    """Six rules on the stock list."""
    return (Check(CHECK_NAME, CHECK_LEVEL)
            .is_complete("stock_id", hint="No nulls in stock_id")
            .is_unique("stock_id", hint="Unique stock_id")
            .has_data_type("stock_id", INTEGRAL, hint="stock_id is an integer")
            .is_complete("company", hint="No nulls in company")
            .is_complete("ticker", hint="No nulls in ticker")
            .satisfies("length(ticker) BETWEEN 3 AND 4 AND ticker NOT RLIKE '[^A-Z]'",
                       "ticker is 3-4 upper-case letters"))


def bars_check() -> Check:
    """Seventeen rules on one ticker's 1-minute bars."""
    check = Check(CHECK_NAME, CHECK_LEVEL)
    for c in BAR_CHECK_COLUMNS:
        check = check.is_complete(c, hint=f"{c} is complete")
    check = check.has_data_type("Datetime", STRING, hint="Datetime is a string")
    for c in BAR_PRICE_COLUMNS:
        check = check.has_data_type(c, FRACTIONAL, hint=f"{c} is a decimal")
    return (check
            .is_non_negative("Volume", hint="Volume is non-negative")
            .has_data_type("Volume", INTEGRAL, hint="Volume is an integer")
            .satisfies("Close >= Low AND Close <= High", "Close is within High and Low")
            .satisfies("High >= Low", "High is greater than or equal to Low"))


def upload_check() -> Check:
    """Rules on raw upload rows: id present and unique, quantity integral, known side."""
    return (Check(CHECK_NAME, CHECK_LEVEL)
            .is_complete("jumun_id")
            .is_unique("jumun_id")
            .has_data_type("jumunryang", INTEGRAL, hint="jumunryang is an integer")
            .is_contained_in("georae_jongryu", TRADE_SIDES))
